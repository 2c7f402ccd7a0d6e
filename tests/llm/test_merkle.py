import hashlib
import re

from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, has_no_python_udfs
from threadmood.llm.merkle import compare_versions, fingerprint_documents

LINES = [f"Line {number} begins. It ends at {number}." for number in range(100)]


def reference_root_hash(text):
    def digest(level, parts):
        return hashlib.sha256((level + "".join(parts)).encode()).hexdigest()

    sections = [[]]
    for line in text.split("\n"):
        paragraph_hash = digest(
            "1", (digest("0", sentence) for sentence in re.split(r"(?<=[.!?] )", line))
        )
        sections[-1].append(paragraph_hash)
        if not line or paragraph_hash[0] in "01":
            sections.append([])
    return digest("3", (digest("2", section) for section in sections if section))


def test_root_hashes_match_reference_and_are_unique(docs_of):
    texts = dict(
        enumerate(
            [
                "",
                " ",
                "\n",
                "a",
                "a\n",
                "a. ",
                "a. b",
                "a.\nb",
                "a\n\nb",
                "b\n\na",
                "😀! é",
            ]
        )
    )
    trees = fingerprint_documents(docs_of(texts))
    roots = collect_by_id(trees, "fingerprint")
    assert roots == {
        doc_id: reference_root_hash(text) for doc_id, text in texts.items()
    }
    assert len(set(roots.values())) == len(texts) and has_no_python_udfs(trees)


def test_insertion_preserves_other_section_hashes(docs_of):
    texts = {1: "\n".join(LINES), 2: "\n".join([*LINES[:3], "New.", *LINES[3:]])}
    trees = collect_by_id(fingerprint_documents(docs_of(texts)), "tree")
    old, new = (
        {section["hash"] for section in trees[doc_id]["sections"]} for doc_id in (1, 2)
    )
    assert len(old) > 5 and len(old - new) <= 1


def test_compare_versions_locates_edits(docs_of):
    original = "\n".join(LINES)
    edited = original.replace("Line 7 b", "Row 7 b").replace(
        "Line 60 b", "New.\nLine 60 b"
    )
    old = {1: original, 2: original, 3: original, 4: "gone", 6: "a"}
    new = {1: original, 2: edited, 3: "\n".join(reversed(LINES)), 5: "fresh", 6: "b"}
    changes = compare_versions(
        *(fingerprint_documents(docs_of(texts)) for texts in (old, new))
    )
    assert collect_by_id(changes, "status", "likeness", "edited_paragraphs") == {
        1: ("unchanged", 1.0, []),
        2: ("edited", 2 * 199 / (201 + 202), [7, 60]),
        3: ("edited", 200 / 201, []),
        4: ("removed", None, None),
        5: ("added", None, None),
        6: ("edited", 0.0, [0]),
    }


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    roots = collect_by_id(fingerprint_documents(odd_docs), "fingerprint")
    assert roots == {
        doc_id: reference_root_hash(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert fingerprint_documents(no_docs).count() == 0
