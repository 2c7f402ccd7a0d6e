import hashlib
import random
import re

from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    has_no_python_udfs,
    with_conflicting_columns,
)
from threadmood.llm import queries, steps
from threadmood.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from threadmood.llm.trigram_index import (
    MATCH_ALL,
    build_inverted_index,
    regex_to_query,
    search_index,
)

# All of these credentials are fake test values and grant no access.
FAKE_SECRETS = {
    "assign": "API_KEY': 'not-a-real-key",
    "access": "AKIA" + "FAKE" * 4,
    "hex": "0f" * 16,
    "github": "ghp_" + "fake" * 9,
    "slack": "xoxb-" + "fake" * 3,
    "google": "AIza" + "fakes" * 7,
    "stripe": "sk_live_" + "fake" * 4,
    "jwt": "eyJfakefake.eyJfakefake.fakefake",
    "bearer": "Authorization: Bearer " + "fake" * 4,
    "url_password": "db://nobody:fake@host.example",
    "private_key": "-----BEGIN FAKE PRIVATE KEY-----\nfake\n-----END FAKE PRIVATE KEY-----",
}


def found(docs, *args):
    rows = collect_by_id(find_secrets(docs, *args), "secrets")
    return {
        doc_id: [tuple(secret.values()) for secret in secrets]
        for doc_id, secrets in rows.items()
    }


def passes(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(passes(term, text) for term in query.terms)


def test_query_requires_only_trigrams_implied_by_regex():
    assert regex_to_query("AKIA[A-Z0-9]{12,}").trigrams() == {"aki", "kia"}
    assert regex_to_query("(?i)ab[cd]e?").trigrams() == {"abc", "abd", "bce", "bde"}
    assert not passes(regex_to_query(r"(foo|bar)\d+baz"), "foo bar")
    for pattern in (
        "[0-9a-f]{32,}",
        "abc|d",
        "(abc)*",
        "[^a]bc",
        r"\p{L}abc",
        "[a[bc]]def",
    ):
        assert regex_to_query(pattern) == MATCH_ALL
    assert [
        rule.kind for rule in RULES if regex_to_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(0)

    def generate_regex(depth):
        if not depth:
            return rng.choice(
                ["a", "b", "C", "ab", "abC", "[ab]", "[^a]", ".", "(?=a)", r"\b"]
            )
        template = rng.choice(
            ["{}{}", "{}{}", "(?:{}|{})", "({})?{}", "({})+{}", "{}({}){{2,3}}"]
        )
        return template.format(generate_regex(depth - 1), generate_regex(depth - 1))

    texts = ["".join(rng.choices("aabbC ", k=rng.randrange(25))) for _ in range(200)]
    for regex in (generate_regex(rng.randint(1, 3)) for _ in range(400)):
        query = regex_to_query(regex)
        assert all(
            passes(query, text) for text in texts if re.search(regex, text)
        ), regex


def test_index_filters_candidates_after_parquet_round_trip(spark, docs_of, tmp_path):
    docs = docs_of({1: "é TOKEN=abcdefgh", 2: "tok oke ken", 3: "toke", 4: ""})
    build_inverted_index(docs).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert collect_by_id(
        search_index(index_df, {"t": regex_to_query("token")}), "passes"
    ) == {1: ["t"], 2: ["t"]}
    assert found(docs, RULES, index_df) == {1: [("assign", 8, 16)], 2: [], 3: [], 4: []}


def test_detects_each_kind_and_short_match_suppresses_overlapping_match(docs_of):
    texts = dict(enumerate(FAKE_SECRETS.values())) | {-1: "token=secret: abcdefghij"}
    kinds = {
        doc_id: [secret[0] for secret in secrets]
        for doc_id, secrets in found(docs_of(texts)).items()
    }
    assert kinds == {doc_id: [kind] for doc_id, kind in enumerate(FAKE_SECRETS)} | {
        -1: []
    }


def test_matches_reference_on_random_texts(docs_of, as_if_large, monkeypatch):
    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(1)
    parts = [
        *FAKE_SECRETS.values(),
        "token",
        "PassWD",
        " = ",
        ":",
        '"',
        " ",
        "\n",
        "😀é",
        "İ",
        "AKIA",
        "ab12",
    ]
    texts = {
        doc_id: "".join(rng.choices(parts, k=rng.randrange(25)))
        for doc_id in range(150)
    }
    texts[150] = generate_text(0, 30_000) + f" {FAKE_SECRETS['hex']}" * 3000
    assert found(docs_of(texts)) == {
        doc_id: plain.secrets(text, RULES) for doc_id, text in texts.items()
    }


def test_redaction_merges_overlaps_and_preserves_other_data(docs_of):
    texts = {
        1: f"é😀 token={FAKE_SECRETS['hex']}! {FAKE_SECRETS['access']}",
        2: None,
        3: "ok",
        4: FAKE_SECRETS["hex"],
    }
    docs = with_conflicting_columns(docs_of(texts))
    redacted_df = redact_secrets(docs, placeholder="#")
    assert redacted_df.columns == docs.columns and has_no_python_udfs(redacted_df)
    assert collect_by_id(redacted_df, "text") == {
        1: "é😀 token=#! #",
        2: None,
        3: "ok",
        4: "#",
    }


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    for rules in ([SecretRule("word", "tako|one")], [SecretRule("letter", "[xz]")]):
        expected = {
            doc_id: plain.secrets(text, rules)
            for doc_id, text in EDGE_CASE_TEXTS.items()
        }
        assert found(odd_docs, rules) == expected
    assert found(no_docs) == {} and redact_secrets(no_docs).count() == 0


def test_report_matches_reference(spark, sample_dir, sample_texts):
    report_df = queries.secrets(spark, sample_dir)
    rows = collect_by_id(report_df, "n_hex", "base_sha256")
    assert has_no_python_udfs(report_df) and rows.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        secrets = plain.secrets(text, BASE_RULES, whole_matches=True)
        serialized = ",".join(":".join(map(str, secret)) for secret in secrets)
        assert rows[doc_id] == (
            serialized.count("hex"),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )


def test_report_assignment_span_starts_at_key_name(spark, docs_of, tmp_path):
    texts = {
        1: f'😀 Token = "{FAKE_SECRETS["hex"]}"',
        2: "password = short",
        3: FAKE_SECRETS["assign"],
        4: None,
    }
    docs_of(texts).write.parquet(str(tmp_path / "documents.parquet"))
    spans = {1: "assign:2:43,hex:11:43", 2: "", 3: "assign:0:25", 4: ""}
    assert collect_by_id(
        queries.secrets(spark, str(tmp_path)), "spans", "n_assign", "base_sha256"
    ) == {
        doc_id: (
            serialized,
            serialized.count("assign"),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        for doc_id, serialized in spans.items()
    }
