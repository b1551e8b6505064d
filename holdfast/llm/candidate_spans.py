"""Extract candidate PII spans and compute their format and context features.

Uses only built-in Spark expressions. Patterns are possessive and anchored to the start of a run, so
they match in linear time and a megabyte of digits cannot overflow the stack.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class CandidateGenerator(NamedTuple):
    """A regex that finds candidates, and a SQL predicate that confirms a ``value`` as PII."""

    name: str
    kind: str
    pattern: str
    certain_if: str = "false"


_MAILBOX = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_HOST_LABEL = r"[A-Za-z0-9-]++"

# Supported PII formats. The first four can be validated by rule; the rest need the model.
GENERATORS = (
    CandidateGenerator(
        "email", "email", rf"{_MAILBOX}@{_HOST_LABEL}(?:\.{_HOST_LABEL})++", "true"
    ),
    CandidateGenerator(
        "dotted_numbers",
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    CandidateGenerator(
        "digit_run",
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "n_digits >= 16 AND passes_luhn = 1",
    ),
    CandidateGenerator(
        "dialled", "phone", r"\+[0-9][ ().0-9-]+[0-9]", "n_digits BETWEEN 8 AND 15"
    ),
    CandidateGenerator(
        "spelled_email",
        "email",
        rf"{_MAILBOX} ?[\[(]at[\])] ?{_HOST_LABEL}(?:(?:\.| ?[\[(]dot[\])] ?){_HOST_LABEL})++",
    ),
    CandidateGenerator(
        "colon_groups",
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])",
    ),
    CandidateGenerator(
        "digit_groups",
        "card",
        r"(?<!\w)(?:\d{13,19}+|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5}))(?!\w)",
    ),
    CandidateGenerator(
        "local_number", "phone", r"(?<![\w+])\(?[0-9][ ().0-9-]{5,16}[0-9](?!\w)"
    ),
    CandidateGenerator(
        "nine_digits", "national_id", r"(?<!\w)[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?!\w)"
    ),
    CandidateGenerator(
        "long_token", "secret", r"(?<![\w+-])(?=[A-Za-z_+-]*+[0-9])[\w+-]{20,}+={0,2}"
    ),
    CandidateGenerator(
        "quoted_value", "secret", r"""(?<=[=:] ?["'])[^\s"']{6,}+(?=["'])"""
    ),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))
# Prefilter: every pattern requires one of these characters, so texts without any are skipped.
_ANY_CANDIDATE = r"[0-9@:=\[(]"

# Context keywords that indicate the type of the value following them.
CUES = {
    "contact": "phone|telephone|tel|call|mobile|cell|fax|whatsapp|contact|mail|email|write",
    "payment": "card|visa|mastercard|amex|credit|debit|payment",
    "identity": "ssn|social security|taxpayer|tax id|passport|national id",
    "credential": "token|key|apikey|secret|password|passwd|pwd|bearer|auth|credential",
    "network": "ip|host|server|client|address|login",
    "record": "order|invoice|ticket|serial|isbn|tracking|item|part|case|version|build|page|total",
    "digest": "commit|sha|sha1|sha256|md5|checksum|digest|hash|revision|uuid|file",
}
_CONTEXT_CHARS = 24


def luhn_sum(digits: str) -> str:
    """Build SQL for the Luhn sum of a digit string, which ends in 0 for a valid card number."""
    doubled = "if(place % 2 = 0, int(digit), int(digit) * 2 % 10 + int(digit) div 5)"
    weighted = f"transform(split(reverse({digits}), ''), (digit, place) -> {doubled})"
    return f"aggregate({weighted}, 0L, (total, one) -> total + one)"


FEATURES = {
    **{
        f"from_{generator.name}": f"generator = {i}"
        for i, generator in enumerate(GENERATORS)
    },
    "n_chars": "length(value)",
    "n_digits": "length(digits)",
    "n_capitals": "regexp_count(value, '[A-Z]')",
    "n_blanks": "regexp_count(value, ' ')",
    "n_dots": "regexp_count(value, '[.]')",
    "n_hyphens": "regexp_count(value, '-')",
    "n_colons": "regexp_count(value, ':')",
    "n_brackets": "regexp_count(value, '[()]')",
    "leading_digit": "ascii(digits)",
    "first_group": "length(regexp_extract(value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(value), '[0-9]+', 0))",
    "passes_luhn": f"if(length(digits) BETWEEN 13 AND 19, {luhn_sum('digits')} % 10 = 0, false)",
    "is_hexadecimal": "value RLIKE '^[0-9A-Fa-f]++$'",
    "is_assigned": r"""before RLIKE r'[=:]\W*+$'""",
    "is_in_number": "before RLIKE '[0-9][.,:-]$' OR after RLIKE '^[.,:-][0-9]'",
    **{
        f"after_{topic}_cue": f"lower(before) RLIKE '(?<![a-z])({keywords})(?![a-z])'"
        for topic, keywords in CUES.items()
    },
}


def candidate_spans(docs: DataFrame) -> DataFrame:
    """Return each generator's matches with ``kind``, ``start``, ``end``, ``certain`` and features.

    Offsets are zero-based code point positions with an exclusive end. Each generator's matches are
    leftmost and non-overlapping; matches from different generators may overlap. Only candidates are
    shuffled.
    """
    generator_ids = range(len(GENERATORS))
    matched = docs.where(F.col("text").rlike(_ANY_CANDIDATE)).withColumns(
        {
            f"values_{i}": F.regexp_extract_all("text", F.lit(GENERATORS[i].pattern), 0)
            for i in generator_ids
        }
    )
    # Spark does not return match offsets, so derive them from the length of the text in between.
    match_structs = (
        F.struct(
            F.lit(i).alias("generator"),
            F.col(f"values_{i}").alias("values"),
            F.when(
                F.size(f"values_{i}") > 0, F.split("text", GENERATORS[i].pattern)
            ).alias("gaps"),
        )
        for i in generator_ids
    )
    context_expr = f"""transform(values, (value, n) -> named_struct(
        'value', value,
        'advance', length(gaps[n]) + length(value),
        'before', right(gaps[n], {_CONTEXT_CHARS}),
        'after', left(gaps[n + 1], {_CONTEXT_CHARS})))"""
    when_clauses = " ".join(
        f"WHEN {i} THEN {GENERATORS[i].certain_if}" for i in generator_ids
    )
    candidates = (
        matched.select("doc_id", F.inline(F.array(*match_structs)))
        .selectExpr(
            "doc_id", "generator", f"posexplode({context_expr}) AS (match_no, match)"
        )
        .select("doc_id", "generator", "match_no", "match.*")
        .withColumn("digits", F.regexp_replace("value", "[^0-9]", ""))
        .withColumns({name: F.expr(f"int({sql})") for name, sql in FEATURES.items()})
        .withColumn("certain", F.expr(f"CASE generator {when_clauses} END"))
    )
    match_window = Window.partitionBy("doc_id", "generator").orderBy("match_no")
    return (
        candidates.repartition("doc_id")
        .withColumn("end", F.sum("advance").over(match_window))
        .withColumn(
            "kind",
            F.get(F.lit([generator.kind for generator in GENERATORS]), "generator"),
        )
        .selectExpr(
            "doc_id", "kind", "end - n_chars AS start", "end", "certain", *FEATURES
        )
    )
