"""A trigram index for finding candidate documents for a regular expression (Cox, 2012)."""

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A subpattern is expanded into its exact set of matching strings only up to this set size.
_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR of ``terms``, which are trigrams or nested queries."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query and its nested queries."""
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)

    def holds_for(self, trigrams: Column) -> Column:
        """Return a predicate that is true when the ``trigrams`` array satisfies the query."""
        conditions = (
            (
                F.array_contains(trigrams, term)
                if isinstance(term, str)
                else term.holds_for(trigrams)
            )
            for term in self.terms
        )
        return reduce(
            and_ if self.needs_all else or_, conditions, F.lit(self.needs_all)
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_inverted_index(texts: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` and distinct byte ``trigram`` of its lower-cased text.

    Write the index to storage to try new patterns without rescanning the texts. If it is queried
    directly, a filter on ``trigram`` is pushed down before the shuffle, so only the required
    posting lists are built.
    """
    lowercased = texts.select("doc_id", F.lower("text").cast("binary").alias("bytes"))
    last_start = F.length("bytes") - 2
    starts = lowercased.withColumn(
        "start", F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
    )
    trigram = F.col("bytes").substr(F.col("start"), F.lit(3)).cast("string")
    return starts.select(trigram.alias("trigram"), "doc_id").distinct()


def search_index(index: DataFrame, queries: dict[str, TrigramQuery]) -> DataFrame:
    """Return each matching ``doc_id`` with the names of the queries it satisfies (``passes``)."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings = index.filter(F.col("trigram").isin(query_trigrams))
    doc_trigrams = postings.groupBy("doc_id").agg(
        F.collect_list("trigram").alias("trigrams")
    )
    names = (
        F.when(query.holds_for(F.col("trigrams")), name)
        for name, query in queries.items()
    )
    matched_names = F.array_compact(F.array(*names).cast("array<string>"))
    return doc_trigrams.select("doc_id", matched_names.alias("passes")).filter(
        F.size("passes") > 0
    )


def regex_to_query(pattern: str) -> TrigramQuery:
    """Return a query that every matching text satisfies; ``MATCH_ALL`` if no trigram is required.

    The pattern is parsed with Python's regex parser, so Java-only syntax also yields ``MATCH_ALL``.
    """
    has_nested_class = re.search(r"\[[^\]]*(\[|&&)", re.sub(r"\\.", "", pattern))
    try:
        return (
            MATCH_ALL
            if has_nested_class
            else _to_query(_analyze_sequence(syntax.parse(pattern)))
        )
    except re.error:
        return MATCH_ALL


def _analyze_sequence(nodes: list) -> set[str] | TrigramQuery:
    """Return the lower-cased strings this node sequence matches, or a query if too many match."""
    required, exact_strings = [], {""}
    for part in (_analyze_node(*node) for node in nodes):
        if isinstance(part, TrigramQuery):
            required, exact_strings = [*required, exact_strings, part], {""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            required, exact_strings = [*required, exact_strings], part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    if not required:
        return exact_strings
    return TrigramQuery(
        True, frozenset(map(_to_query, [*required, exact_strings])) - {MATCH_ALL}
    )


def _analyze_node(opcode, value) -> set[str] | TrigramQuery:
    match opcode:
        case syntax.LITERAL if ord(" ") <= value <= ord("~"):
            return {chr(value).lower()}
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in value])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if min_repeats == 0:
                return (
                    _analyze_alternation([{""}, _analyze_sequence(body)])
                    if max_repeats == 1
                    else MATCH_ALL
                )
            return _to_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return MATCH_ALL


def _analyze_alternation(
    parts: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if all(isinstance(part, set) for part in parts):
        return set().union(*parts)
    return _or_queries({_to_query(part) for part in parts})


def _to_query(part: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(part, TrigramQuery):
        return part
    trigram_sets = (
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in part
    )
    return _or_queries({TrigramQuery(True, trigrams) for trigrams in trigram_sets})


def _or_queries(queries: set[TrigramQuery]) -> TrigramQuery:
    return (
        MATCH_ALL if MATCH_ALL in queries else TrigramQuery(False, frozenset(queries))
    )
