"""All keys, passwords and hosts in this module are fake test data."""

import hashlib
import random
import re

from stopwise.llm import credentials
from stopwise.llm.credentials import find_secrets, redact_secrets
from stopwise.llm.queries import secret_spans
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, read_parquet_rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "madeUp/Secret+0123456789madeUpSecretXYZx"
HEX = "0123456789abcdef" * 2
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_strong_spans(text, whole=False):
    rules = [
        ("assign", f"(?ai){ASSIGNMENT_PATTERN}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(table, texts, **options):
    return [
        row.spans
        for row in sorted(
            find_secrets(table(DOCUMENTS_SCHEMA, enumerate(texts)), **options).collect()
        )
    ]


def test_strong_spans_match_regex_reference(table):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "to\u212aen",
        "secret: ",
        "=",
        "=",
        '"',
        " ",
        "\n",
        "\U0001f600",
        "abc",
        "AKIA",
        FAKE_ACCESS_KEY,
        HEX,
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(300)] + [
        "secret: token: abcdefg",
        HEX[:23],
        *EDGE_CASE_TEXTS,
    ]
    for text, spans in zip(texts, scan(table, texts), strict=True):
        assert [span[:3] for span in spans if span.strong] == reference_strong_spans(
            text
        )


def test_weak_spans_require_nearby_complementary_span(table):
    cases = {
        f"see {FAKE_SECRET_KEY}": [],
        "user=ann host=db.invalid": [],
        f"pwd=hunter2 {FAKE_SECRET_KEY}": [],
        f"{FAKE_ACCESS_KEY} and {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY),
            ("blob", FAKE_SECRET_KEY),
        ],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY)],
        "[one]\nuser=ann\n[two]\npwd=hunter2\n": [],
        "pg://ann:hunt3r@d.invalid:54/x": [
            ("account", "ann"),
            ("passphrase", "hunt3r"),
            ("endpoint", "d.invalid:54"),
        ],
        "login: ann\npassword: longenough": [
            ("account", "ann"),
            ("assign", "longenough"),
        ],
        f"https://docs.invalid/{FAKE_SECRET_KEY}": [],
    }
    for (text, expected), spans in zip(
        cases.items(), scan(table, list(cases)), strict=True
    ):
        assert [(span.kind, text[span.start : span.end]) for span in spans] == expected


def test_linked_spans_match_all_pairs_reference(table):
    rng, texts, expected = random.Random(2), [], []
    for _ in range(120):
        text, parts, scope = "", [], 0
        for _ in range(rng.randrange(1, 9)):
            prefix, value, is_secret = rng.choice(
                [
                    ("user=", "ann", False),
                    ("pin=", "1234", True),
                    ("", FAKE_SECRET_KEY, True),
                ]
            )
            if rng.random() < 0.15:
                text, scope = text + "\n\n", scope + 1
            text += " " * rng.randrange(1, 25) + prefix + value
            parts.append((len(text) - len(value), len(text), is_secret, scope))
        texts.append(text)
        expected.append(
            [
                (start, end)
                for start, end, is_secret, scope in parts
                if any(
                    p[2:] == (not is_secret, scope)
                    and max(p[0] - end, start - p[1]) <= 16
                    for p in parts
                )
            ]
        )
    assert sum(map(len, expected)) > 100
    assert [
        [(span.start, span.end) for span in spans]
        for spans in scan(table, texts, reach=16)
    ] == expected


def test_redaction_masks_only_secret_spans(table):
    redactions = {
        f'\U0001f600 token = "{HEX}"\ufeff, {HEX}\ufeffx': '\U0001f600 token = "#"\ufeff, #\ufeffx',
        f"{HEX}{FAKE_ACCESS_KEY}": "#",
        f"user=ann {HEX} " * 20_000: "user=# # " * 20_000,
    }
    rows = list(enumerate([*EDGE_CASE_TEXTS, *redactions]))
    documents = table(DOCUMENTS_SCHEMA, [*rows, rows[-2], (None, HEX)]).selectExpr(
        "7 AS row", "*", "8 AS spans", "9 AS start"
    )
    actual = sorted(map(tuple, redact_secrets(documents, "#").collect()))
    assert actual == [
        (7, doc_id, redactions.get(text, text), 8, 9) for doc_id, text in rows
    ]
    assert find_secrets(documents).count() == len(rows)
    assert (
        redact_secrets(table(DOCUMENTS_SCHEMA, [])).count()
        == find_secrets(table(DOCUMENTS_SCHEMA, [])).count()
        == 0
    )


def test_plan_has_no_python_udfs_or_cross_joins(table, monkeypatch):
    monkeypatch.setattr(credentials, "materialize", lambda df, purpose: df)
    plan = (
        redact_secrets(table(DOCUMENTS_SCHEMA, [(1, HEX)]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "regexp_extract_all" in plan and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plan
    )


def test_query_counts_and_hashes_strong_spans(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(medium_dir, "documents")
    }
    rows = secret_spans(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = reference_strong_spans(texts[row.doc_id], whole=True)
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(","))


def test_query_assignment_spans_start_at_key_name(spark, table, tmp_path):
    texts = [f'\U0001f600 Token = "{HEX}"', "user=token=abcdefg", "token=short", None]
    table(DOCUMENTS_SCHEMA, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(secret_spans(spark, str(tmp_path)).collect())
    base_spans = ["assign:2:43,hex:11:43", "assign:5:18", "", ""]
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in base_spans
    ]
    assert [row.spans for row in rows] == [
        base_spans[0],
        "assign:5:18,account:5:10",
        "",
        "",
    ]
