"""Tests for text generation. Prompts, replies, the endpoint and its API key are all fake."""

from __future__ import annotations

import io
import json
import time
from itertools import pairwise
from urllib.error import HTTPError, URLError

import pytest

from holdfast.models.text import GENERAL_BENEFIT, ChatModel, offline_writer
from holdfast.operators.generation import generate_text
from holdfast.plans import outreach
from holdfast.schemas import CASES, TableSpec
from tests.support import (
    make_arrow_table,
    assert_results_equal,
    collect_by_key,
    read_extract_rows,
    make_df,
    values,
)

PROMPTS = TableSpec.of("prompts", prompt="string")
URL = "https://models.invalid/chat"


def make_prompts_df(spark, *prompts):
    return make_df(spark, PROMPTS, [{"prompt": prompt} for prompt in prompts])


def test_model_failures_are_isolated_per_prompt(spark):
    def faulty_model(prompt):
        return {"number": 7, "broken": "\ud800", '柳 "a"\n': prompt}[prompt]

    prompts_df = make_prompts_df(spark, "number", "broken", "unknown", '柳 "a"\n', None)
    responses = collect_by_key(
        generate_text(prompts_df, faulty_model, workers=1), "prompt"
    )
    assert {
        prompt: (row["reply"], row["failed"]) for prompt, row in responses.items()
    } == {
        "number": (None, True),
        "broken": (None, True),
        "unknown": (None, True),
        '柳 "a"\n': ('柳 "a"\n', False),
        None: (None, False),
    }
    assert all(bool(row["error_text"]) == row["failed"] for row in responses.values())


def test_model_calls_respect_rate_limit(spark):
    prompts_df = make_prompts_df(spark, *"abcde")
    responses_df = generate_text(
        prompts_df, lambda _: str(time.monotonic()), workers=1, calls_per_second=20
    )
    call_times = sorted(map(float, values(responses_df, "reply")))
    assert min(later - earlier for earlier, later in pairwise(call_times)) > 0.04
    with pytest.raises(ValueError, match="number of workers"):
        generate_text(prompts_df, str.upper, calls_per_second=20)


def test_transcripts_are_sent_without_truncation(spark, awkward_dir):
    expected = []
    for row in read_extract_rows(awkward_dir, CASES):
        text = row["transcript_text"]
        failed = text is not None and not 0 < len(text) <= 8000
        reply = None if text is None or failed else "".join(text.partition(".")[:2])
        expected.append({"case_id": row["case_id"], "reply": reply, "failed": failed})
    response_spec = TableSpec.of(
        "answers", case_id="string", reply="string", failed="boolean"
    )
    result_df = outreach.generate_text(spark, awkward_dir).drop("error_text")
    assert_results_equal(result_df, make_arrow_table(response_spec, expected))


def test_offline_writer_handles_any_prompt():
    assert "Dear Zoë," in offline_writer("Name:  Zoë \nSegment: STUDENT")
    assert GENERAL_BENEFIT in offline_writer("")


class FakeEndpoint:
    """Fake that raises queued errors in order, then succeeds. Records requests and retry delays."""

    def __init__(self, monkeypatch, *errors):
        self.problems = list(errors)
        self.requests = []
        self.waits = []
        monkeypatch.setattr("urllib.request.urlopen", self.answer)
        monkeypatch.setattr("holdfast.models.text.sleep", self.waits.append)

    def answer(self, request, timeout):
        self.requests.append(request)
        if self.problems:
            raise self.problems.pop(0)
        return io.StringIO(json.dumps({"choices": [{"message": {"content": "Hello"}}]}))


def make_http_error(status, **headers):
    return HTTPError(URL, status, "refused", headers, None)


def test_chat_model_sends_prompt_with_api_key_from_environment(monkeypatch):
    endpoint = FakeEndpoint(monkeypatch)
    monkeypatch.setenv("MODEL_KEY", "made-up-key")
    model = ChatModel(URL, "small", "MODEL_KEY")
    assert model("Write.") == "Hello"
    (request,) = endpoint.requests
    assert json.loads(request.data)["messages"] == [
        {"role": "user", "content": "Write."}
    ]
    assert request.get_header("Authorization") == "Bearer made-up-key"
    assert "made-up-key" not in repr(model)


def test_chat_model_retries_transient_errors_with_backoff(monkeypatch):
    errors = (
        make_http_error(429, **{"Retry-After": "9"}),
        make_http_error(503),
        URLError("no route"),
    )
    endpoint = FakeEndpoint(monkeypatch, *errors)
    assert ChatModel(URL, "small")("Write.") == "Hello"
    assert endpoint.waits == [9, 4, 8]


@pytest.mark.parametrize(("status", "attempts"), [(401, 1), (500, 4)])
def test_chat_model_raises_on_persistent_http_error(monkeypatch, status, attempts):
    endpoint = FakeEndpoint(monkeypatch, *[make_http_error(status)] * 9)
    with pytest.raises(HTTPError):
        ChatModel(URL, "small")("Write.")
    assert len(endpoint.requests) == attempts
