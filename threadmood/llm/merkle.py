"""Build and compare Merkle trees of documents using only native Spark expressions.

The root hashes its sections, a section its paragraphs, and a paragraph its sentences. Equal root
hashes imply equal texts. When two roots differ, traversing the differing branches finds the edits.

Each line is a paragraph. Sections use content-defined chunking: one ends at a blank line, or after
one paragraph in eight, selected by hash. Text without blank lines is therefore still split into
sections, and an insertion does not shift the boundaries of other sections.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.llm.corpus import get_document_texts

# Domain separation: each level has its own hash prefix, so text cannot collide with a hash list.
SENTENCE, PARAGRAPH, SECTION, DOCUMENT = "0123"
_SENTENCE_END_PATTERN = r"(?<=[.!?] )"
_SECTION_BOUNDARY_THRESHOLD = "2"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` (the hex root hash) and full ``tree``.

    Null text is treated as empty. Rows with a null ``doc_id`` are dropped, duplicate ids keep the
    lexicographically greatest text, and other columns are ignored. Equal texts get equal
    fingerprints.
    """
    trees = get_document_texts(docs).select(
        "doc_id", build_merkle_tree(F.col("text")).alias("tree")
    )
    return trees.select("doc_id", F.col("tree.hash").alias("fingerprint"), "tree")


def compare_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two outputs of ``fingerprint_documents`` without needing the original texts.

    Returns ``doc_id``, ``status`` (added, removed, unchanged or edited) and, where both versions
    exist, their similarity (``likeness``) and the indices of the new version's
    ``edited_paragraphs``.
    """
    old_df, new_df = (
        trees.select("doc_id", F.col("tree").alias(name))
        for name, trees in (("old", old_df), ("new", new_df))
    )
    status = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old.hash") == F.col("new.hash"), "unchanged")
        .otherwise("edited")
    )
    in_both_versions = F.isnotnull("old") & F.isnotnull("new")
    return old_df.join(new_df, "doc_id", "full").select(
        "doc_id",
        status.alias("status"),
        F.when(in_both_versions, likeness(F.col("new"), F.col("old"))).alias(
            "likeness"
        ),
        F.when(in_both_versions, edited_paragraphs(F.col("new"), F.col("old"))).alias(
            "edited_paragraphs"
        ),
    )


def build_merkle_tree(text: Column) -> Column:
    """Build a struct of the root ``hash`` and ``sections``; null text is treated as empty.

    Each section has a ``hash`` and ``paragraphs``. Each paragraph has a ``hash``, a zero-based
    ``number`` and the hashes of its ``sentences``.
    """

    def hash_sentences(line: Column) -> Column:
        return F.transform(
            F.split(line, _SENTENCE_END_PATTERN),
            lambda sentence: _hash_node(SENTENCE, sentence),
        )

    def build_paragraph_node(sentences: Column, index: Column) -> Column:
        fields = (
            _hash_node(PARAGRAPH, sentences),
            index.alias("number"),
            sentences.alias("sentences"),
        )
        return F.struct(*fields)

    def build_root_node(sections: Column) -> Column:
        return F.struct(
            _hash_node(DOCUMENT, sections["hash"]), sections.alias("sections")
        )

    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    paragraphs = F.transform(F.transform(lines, hash_sentences), build_paragraph_node)
    return _evaluate_once(
        _evaluate_once(paragraphs, _group_into_sections), build_root_node
    )


def likeness(tree: Column, other_tree: Column) -> Column:
    """Return the Dice similarity of two trees' sentence and root hashes; 1 only if they are equal."""

    def get_distinct_hashes(root: Column) -> Column:
        sentences = F.flatten(F.flatten(root["sections"]["paragraphs"])["sentences"])
        return F.array_distinct(F.array_append(sentences, root["hash"]))

    def dice_coefficient(pair: Column) -> Column:
        intersection_size = F.array_size(F.array_intersect(pair[0], pair[1]))
        return 2 * intersection_size / (F.array_size(pair[0]) + F.array_size(pair[1]))

    return _evaluate_once(
        F.array(get_distinct_hashes(tree), get_distinct_hashes(other_tree)),
        dice_coefficient,
    )


def edited_paragraphs(tree: Column, other_tree: Column) -> Column:
    """Return the indices of the paragraphs new in ``tree``, comparing only changed sections."""
    paragraphs, other_paragraphs = (
        F.flatten(_unmatched_nodes(left["sections"], right["sections"])["paragraphs"])
        for left, right in ((tree, other_tree), (other_tree, tree))
    )
    return _unmatched_nodes(paragraphs, other_paragraphs)["number"]


def _hash_node(level: str, content: Column) -> Column:
    return F.sha2(F.concat_ws("", F.lit(level), content), 256).alias("hash")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _group_into_sections(paragraphs: Column) -> Column:
    blank_line_hash = ""
    for level in (SENTENCE, PARAGRAPH):
        blank_line_hash = hashlib.sha256(
            f"{level}{blank_line_hash}".encode()
        ).hexdigest()

    def is_section_end(paragraph: Column) -> Column:
        is_boundary = (paragraph["hash"] < _SECTION_BOUNDARY_THRESHOLD) | (
            paragraph["hash"] == blank_line_hash
        )
        return is_boundary | (paragraph["number"] == F.size(paragraphs) - 1)

    def split_at_boundaries(section_ends: Column) -> Column:
        def slice_section(end: Column, section_index: Column) -> Column:
            start = F.coalesce(F.get(section_ends, section_index - 1) + 1, F.lit(0))
            return F.transform(F.sequence(start, end), lambda i: F.get(paragraphs, i))

        return F.transform(section_ends, slice_section)

    return F.transform(
        _evaluate_once(
            F.filter(paragraphs, is_section_end)["number"], split_at_boundaries
        ),
        lambda group: F.struct(
            _hash_node(SECTION, group["hash"]), group.alias("paragraphs")
        ),
    )


def _unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the nodes whose hash does not appear in ``other_nodes``."""

    def filter_unmatched(candidates: Column) -> Column:
        unmatched_hashes = F.array_except(candidates["hash"], other_nodes["hash"])
        return _evaluate_once(
            unmatched_hashes,
            lambda hashes: F.filter(
                candidates, lambda node: F.array_contains(hashes, node["hash"])
            ),
        )

    return _evaluate_once(nodes, filter_unmatched)
