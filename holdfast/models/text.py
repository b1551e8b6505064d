"""Text models: a client for a hosted language model, and two offline stubs."""

from __future__ import annotations

import json
import os
import re
import sys
import urllib.error
import urllib.request
from dataclasses import dataclass
from time import sleep

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from holdfast.operators.generation import TextModel

# Pickle these models by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Retention offer for each customer segment, used by the offline writer.
BENEFITS = {
    "student": "a year without account or overdraft fees",
    "young professional": "double card rewards for the next six months",
    "established": "a better rate on your savings",
    "high net worth": "a personal adviser and free wire transfers",
}
GENERAL_BENEFIT = "three months without account fees"

_RETRYABLE_STATUS_CODES = (408, 429, 500, 502, 503, 504)


@dataclass(frozen=True)
class ChatModel:
    """HTTP client for a language model served through a chat completions API.

    ``key_variable`` names the executor environment variable that holds the API key, so the key
    never appears in a query plan or log. Transient HTTP errors and connection failures are
    retried with exponential backoff.
    """

    url: str
    name: str
    key_variable: str | None = None
    timeout_seconds: float = 60.0
    attempts: int = 4

    def __call__(self, prompt: str) -> str:
        for attempt in range(1, self.attempts):
            try:
                return self._complete(prompt)
            except urllib.error.HTTPError as error:
                if error.code not in _RETRYABLE_STATUS_CODES:
                    raise
                delay = error.headers.get("Retry-After", "")
                sleep(
                    min(int(delay), self.timeout_seconds)
                    if delay.isdigit()
                    else 2**attempt
                )
            except OSError:
                sleep(2**attempt)
        return self._complete(prompt)

    def _complete(self, prompt: str) -> str:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        body = {"model": self.name, "messages": [{"role": "user", "content": prompt}]}
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def offline_writer(prompt: str) -> str:
    """Render an email template from the prompt's ``Name:`` and ``Segment:`` lines. Never fails."""
    fields = dict(re.findall(r"^(Name|Segment): (.*)$", prompt, flags=re.MULTILINE))
    name = fields.get("Name", "").strip() or "customer"
    benefit = BENEFITS.get(fields.get("Segment", "").strip().lower(), GENERAL_BENEFIT)
    return (
        f"Dear {name},\nwe are sorry if banking with us has been harder than it should be. "
        f"To thank you for your trust, we would like to offer you {benefit}.\n"
        "Your customer care team"
    )


def first_sentence(prompt: str, longest: int = 8000) -> str:
    """Return the first sentence as a summary. Reject empty or oversized input like a real model."""
    if not 0 < len(prompt) <= longest:
        raise ValueError(
            f"a prompt must have 1 to {longest} characters, not {len(prompt)}"
        )
    sentence, separator, _ = prompt.partition(".")
    return sentence + separator


def configured_model(spark: SparkSession) -> TextModel:
    """The model named by the ``spark.holdfast.model.*`` settings. There is no default."""
    url, name = (
        spark.conf.get(f"spark.holdfast.model.{key}", None) for key in ("url", "name")
    )
    if not (url and name):
        raise ValueError(
            "set spark.holdfast.model.url and .name to the model that writes emails"
        )
    return ChatModel(
        url, name, spark.conf.get("spark.holdfast.model.keyVariable", None)
    )


def model_name(model: TextModel) -> str:
    """Return the model name to record with its generated output."""
    return getattr(model, "name", None) or getattr(
        model, "__name__", type(model).__name__
    )
