import math
import random

from stopwise.llm.fingerprints import (
    MULTIPLIERS,
    TRIPLETS,
    fingerprint_distance,
    fingerprint,
    fingerprint_documents,
    likeness,
)
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, random_text


def reference_fingerprint(text):
    data = (text or "").encode()
    padded, counts = b"\xff" * 4 + data, [0] * 256
    for start in range(len(data)):
        for offsets, multiplier in zip(TRIPLETS, MULTIPLIERS.tolist(), strict=True):
            triplet = sum(padded[start + offset] << 8 * offset for offset in offsets)
            counts[triplet * multiplier % 2**64 >> 56] += 1
    quartiles = [sorted(counts)[rank] for rank in (63, 127, 191)]
    body = int(
        "".join(
            str(sum(count > quartile for quartile in quartiles)) for count in counts
        ),
        4,
    )
    return f"{int(4 * math.log2(len(data) + 1)):02x}{body:0128x}"


def reference_distance(left, right):
    diffs = [
        abs((int(left, 16) >> shift & 3) - (int(right, 16) >> shift & 3))
        for shift in range(0, 512, 2)
    ]
    return min(
        512,
        sum(6 if diff == 3 else diff for diff in diffs)
        + 6 * abs(int(left[:2], 16) - int(right[:2], 16)),
    )


def test_fingerprints_match_reference(table):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(12_000, 1),
        "",
        "copy",
        "copy",
        *(random_text(400, seed) for seed in range(15)),
    ]
    rows = [*enumerate(texts), (8, "copy"), (None, "copy")]
    documents = (
        table(DOCUMENTS_SCHEMA, rows).selectExpr("*", "1 AS fingerprint").coalesce(1)
    )
    actual = fingerprint_documents(documents).collect()
    assert list(map(tuple, actual)) == [
        (doc_id, text, reference_fingerprint(text)) for doc_id, text in rows
    ]
    assert actual[0].fingerprint == "0" * 130
    assert fingerprint_documents(table(DOCUMENTS_SCHEMA, [])).count() == 0


def test_distances_match_reference(table):
    rng = random.Random(1)
    fingerprints = [
        f"{rng.randrange(30, 40):02x}{rng.getrandbits(512):0128x}" for _ in range(12)
    ] + ["0" * 130, "f" * 130]
    pairs = [(left, right) for left in fingerprints for right in fingerprints]
    distances = table(
        "one string, other string", [*pairs, (None, fingerprints[0])]
    ).select(fingerprint_distance("one", "other"))
    assert [row[0] for row in distances.collect()] == [
        *(reference_distance(*pair) for pair in pairs),
        None,
    ]


def test_similarity_decreases_as_more_text_changes(table):
    text = random_text(1000, 1)
    replacement = random_text(1000, 2)
    pairs = [
        (text, text[:prefix_len] + replacement[prefix_len : len(text)])
        for prefix_len in (len(text), 7000, 3700, 0)
    ]
    fingerprints = table("one string, other string", pairs).select(
        fingerprint("one").alias("a"), fingerprint("other").alias("b")
    )
    identical, minor_edit, half_edited, unrelated = (
        row[0] for row in fingerprints.select(likeness("a", "b")).collect()
    )
    assert (
        1 == identical > minor_edit > 0.8 > half_edited > unrelated + 0.2
        and unrelated >= 0
    )
