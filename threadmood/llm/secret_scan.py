"""Find and redact credentials in documents using only native Spark expressions.

A trigram index prefilters the candidate documents for each rule. Patterns with no required
trigrams are evaluated on every document.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmood.llm import trigram_index
from threadmood.llm.corpus import get_document_texts
from threadmood.llm.steps import broadcast_if_small, materialize


class SecretRule(NamedTuple):
    """Detection rule for one kind of secret.

    ``pattern`` is a Java regular expression that must not match the empty string. Its capture
    ``group`` must end the match, and counts as a secret if it has at least ``min_length``
    characters. The reported span is that group, or the full match (such as a name and its value)
    if ``spans_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    spans_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Adds the documented formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"(?i)authorization: *bearer +([A-Za-z0-9._~+/=-]{16,})", group=1
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)


def find_secrets(
    docs_df: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index_df: DataFrame | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with its ``secrets``, an array of ``kind``, ``start`` and ``end``.

    Offsets are zero-based and in code points. Each rule yields its leftmost non-overlapping
    matches, but matches of different rules may overlap. Secrets are sorted by start, then by rule
    order. ``index_df`` is a stored ``trigram_index.build_inverted_index`` result for the same
    documents; if omitted, the required posting lists are built on the fly.

    Null or empty text has no secrets, rows with a null ``doc_id`` are dropped, duplicate ids keep
    the maximum text, and other columns are ignored.
    """
    texts_df = get_document_texts(docs_df)
    output_fields = ("kind", "start", "end")
    secrets = F.transform(
        "found",
        lambda secret: F.struct(*(secret[name].alias(name) for name in output_fields)),
    )
    joined_df = texts_df.select("doc_id").join(
        _scan(texts_df, rules, index_df), "doc_id", "left"
    )
    return joined_df.select("doc_id", F.coalesce(secrets, F.array()).alias("secrets"))


def redact_secrets(
    docs_df: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each run of secrets in ``text`` with ``placeholder``.

    ``docs_df`` must have one row per ``doc_id``. All columns are preserved regardless of name, and
    texts without secrets, including nulls, are unchanged.
    """
    secrets_df = broadcast_if_small(
        materialize(_scan(get_document_texts(docs_df), rules, None), "secrets")
    )
    rows_df = docs_df.select("doc_id", F.struct("*").alias("row")).join(
        secrets_df, "doc_id", "left"
    )
    rows_df = rows_df.withColumn(
        "gaps", _unredacted_ranges(F.col("found"), F.octet_length("row.text"))
    )

    def redact_bytes(text_bytes: Column) -> Column:
        segments = F.transform(
            "gaps", lambda gap: text_bytes.substr(gap[0] + 1, gap[1] - gap[0])
        )
        return F.array_join(segments.cast("array<string>"), placeholder)

    redacted = F.transform(F.array(F.col("row.text").cast("binary")), redact_bytes)[0]
    text = F.when(F.isnull("found"), F.col("row.text")).otherwise(redacted)
    return rows_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _scan(
    texts_df: DataFrame, rules: Sequence[SecretRule], index_df: DataFrame | None
) -> DataFrame:
    """Return ``doc_id`` and the sorted ``found`` array for each document that contains secrets."""
    queries = {
        str(rule_id): trigram_index.regex_to_query(rule.pattern)
        for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query
        for rule_id, query in queries.items()
        if query != trigram_index.MATCH_ALL
    }
    index_df = (
        trigram_index.build_inverted_index(texts_df) if index_df is None else index_df
    )
    candidates_df = broadcast_if_small(
        materialize(trigram_index.search_index(index_df, indexed_queries), "candidates")
    )

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        is_candidate = (
            F.array_contains("passes", str(rule_id))
            if str(rule_id) in indexed_queries
            else F.lit(True)
        )
        has_match = F.when(is_candidate, F.col("text").rlike(rule.pattern))
        return F.when(has_match, _match_spans(rule_id, rule)).otherwise(F.array())

    all_matches = F.concat(
        *(apply_rule(rule_id, rule) for rule_id, rule in enumerate(rules))
    )
    matches_df = texts_df.join(candidates_df, "doc_id", "left").select(
        "doc_id", F.inline(all_matches)
    )
    cumulative_window = Window.partitionBy("doc_id", "rule").orderBy("number")
    spans_df = matches_df.withColumns(
        {
            "end": F.sum("advance").over(cumulative_window),
            "end_byte": F.sum("advance_bytes").over(cumulative_window),
        }
    )
    secret = F.struct(
        (F.col("end") - F.col("length")).alias("start"),
        "rule",
        "kind",
        "end",
        (F.col("end_byte") - F.col("length_bytes")).cast("int").alias("start_byte"),
        F.col("end_byte").cast("int").alias("end_byte"),
    )
    valid_df = spans_df.filter("is_long_enough")
    return valid_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(secret)).alias("found")
    )


def _match_spans(rule_id: int, rule: SecretRule) -> Column:
    """Return each match's span length and its end offset relative to the previous match's end."""
    full_matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("whole")
    secrets = F.regexp_extract_all("text", F.lit(rule.pattern), rule.group).alias(
        "secret"
    )
    parts = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"), full_matches, secrets
    )
    span_field = "whole" if rule.spans_match else "secret"
    return F.transform(
        F.filter(parts, lambda part: part.whole.isNotNull()),
        lambda part, match_index: F.struct(
            F.lit(rule_id).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            (F.length(part.secret) >= rule.min_length).alias("is_long_enough"),
            match_index.alias("number"),
            F.length(part[span_field]).alias("length"),
            F.octet_length(part[span_field]).alias("length_bytes"),
            (F.length(part.gap) + F.length(part.whole)).alias("advance"),
            (F.octet_length(part.gap) + F.octet_length(part.whole)).alias(
                "advance_bytes"
            ),
        ),
    )


def _unredacted_ranges(secrets: Column, num_bytes: Column) -> Column:
    """Return the byte ranges not covered by any secret, allowing for overlapping secrets.

    With starts and ends sorted independently, each uncovered range runs from an end to the next
    start.
    """
    gap_starts = F.array_prepend(F.sort_array(secrets["end_byte"]), 0)
    gap_ends = F.array_append(F.sort_array(secrets["start_byte"]), num_bytes)
    ranges = F.zip_with(gap_starts, gap_ends, lambda start, end: F.array(start, end))
    return F.filter(ranges, lambda gap: gap[0] <= gap[1])
