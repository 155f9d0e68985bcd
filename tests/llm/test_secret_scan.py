"""All keys, passwords and digests in this module are synthetic test data."""

import base64
import hashlib
import random
import string
import uuid

from tallyfold.llm import queries
from tallyfold.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_corpus,
    random_text,
    values,
    with_clashing_columns,
)

HEX = "0123456789abcdef"


def scan_secret_spans(spark, texts):
    scanned_df = find_secrets(
        with_clashing_columns(make_corpus(spark, texts), "secrets kind start")
    )
    return [[tuple(span) for span in spans] for spans in values(scanned_df, "secrets")]


def test_pattern_boundary_cases(spark):
    cases = {
        "🙂 Api_Key' : 'madeup-value'": [("assign", 14, 26)],
        "secret: q7Zx2KpV9wLm4RtY8bNc3HdJ": [("assign", 8, 32), ("random", 8, 32)],
        "password=only-eleven": [],
        "password=\tmadeup-value": [],
        "ſecret=madeup-value": [],
        f"token={HEX}": [("assign", 6, 22), ("hex", 6, 22)],
        "token=token: madeup-value": [],
        "AKIA" + "X" * 14 + " AKIA" + "X" * 13: [("access", 0, 18)],
        f"z{HEX}z {HEX[1:]} {HEX.upper()}": [("hex", 1, 17)],
    }
    assert scan_secret_spans(spark, cases) == list(cases.values())


def test_detects_random_keys_without_keyword(spark):
    rng = random.Random(1)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 60))
        )
        for _ in range(150)
    ]
    keys += [base64.b64encode(rng.randbytes(32)).decode() for _ in range(50)]
    findings = scan_secret_spans(spark, [f"use {key} here" for key in keys])
    assert (
        sum(
            spans == [("random", 4, 4 + len(key))] for key, spans in zip(keys, findings)
        )
        >= 196
    )


def test_ignores_digests_identifiers_and_prose(spark):
    digest = hashlib.sha256(b"made up")
    rng = random.Random(2)
    encoded = base64.b64encode(digest.digest()).decode()
    texts = [
        digest.hexdigest().upper(),
        f'integrity="sha256-{encoded}"',
        f"checksum: {encoded}",
        f"data:image/png;base64,{encoded}",
        f"/users/{uuid.UUID(bytes=digest.digest()[:16])}",
        "AbstractSingletonProxyFactoryBean getElementsByTagNameNS x86_64-pc-linux-gnu-gcc-12 /usr/lib64/libz3/v4",
        "Donaudampfschifffahrtsgesellschaft " + "-" * 80,
        *(random_text(rng, 500, lang) for lang in SYLLABLES),
        *EDGE_CASE_TEXTS,
    ]
    assert scan_secret_spans(spark, texts) == [[]] * len(texts)


def test_ignores_hex_only_at_digest_length_outside_credential_context(spark):
    digits = "9F3A7C1E5B8D2F4A" * 4
    identifier = "7f3a9c1e-5b8d-4f2a-9c1e-3a7f5b8d2f4a"
    cases = {
        f"commit {digits[:40]}": [],
        f"Bearer {digits[:40]}": [("random", 7, 47)],
        f"commit {digits[:48]}": [("random", 7, 55)],
        f"primary_key: {identifier}": [],
        f"private_key: {identifier}": [("random", 13, 49)],
        "private_key = readKeyFromEnvironment": [],
    }
    assert scan_secret_spans(spark, cases) == list(cases.values())


def test_detects_single_case_and_short_keys(spark):
    # The keys and the rare word are synthetic.
    lowercase_key = "qzxkvjwpfhgbmzqtxvkdjrwyqpzgxhfn"
    mixed_key = "q7Zx2KpV9wLm4RtY"
    rare_word = "keitenpfstber"
    cases = {
        f"use {lowercase_key} here": [("random", 4, 36)],
        f"use {lowercase_key.upper()} here": [("random", 4, 36)],
        f"use sk-{lowercase_key} here": [("random", 4, 39)],
        f"Bearer {lowercase_key[:12]}": [("random", 7, 19)],
        f"private_key: {lowercase_key[:16].upper()}": [("random", 13, 29)],
        f"use {mixed_key} here": [("random", 4, 20)],
        f"use {mixed_key[:12]} here": [("random", 4, 16)],
        f"{rare_word} INTERNATIONALIZATION COPY_BUFSIZE": [],
        "Bearer authentication": [],
    }
    assert scan_secret_spans(spark, cases) == list(cases.values())


def test_scores_very_long_letter_sequences_in_full(spark):
    noise = "".join(random.Random(3).choices(string.ascii_letters, k=2_000_000))
    mostly_words = noise[:1000] + "information" * 100_000
    findings = scan_secret_spans(spark, [noise, mostly_words])
    assert [[span for span in spans if span[0] == "random"] for spans in findings] == [
        [("random", 0, len(noise))],
        [],
    ]


def test_redacts_overlapping_spans_and_secrets_at_end_of_long_text(spark):
    filler = "word " * 200_000
    texts = [
        None,
        "",
        "clean",
        f"{HEX} and token=zz{HEX}zz, ok",
        filler + HEX,
        filler + HEX,
    ]
    expected = [
        None,
        "",
        "clean",
        "[REDACTED] and token=[REDACTED], ok",
        *[filler + "[REDACTED]"] * 2,
    ]
    redacted_df = redact_secrets(make_corpus(spark, texts))
    assert values(redacted_df, "text") == expected
    assert not any(values(find_secrets(redacted_df), "secrets"))


def test_report_hashes_only_pattern_matches(spark, tmp_path):
    make_corpus(spark, [f"q7Zx2KpV9wLm4RtY8bNc3HdJ token={HEX}", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    base_spans = "assign:25:47,hex:31:47"
    assert sorted(
        map(tuple, queries.secret_findings(spark, str(tmp_path)).collect())
    ) == [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"random:0:24,{base_spans}",
            1,
        ),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0),
    ]


def test_report_spans_full_assignment_but_checks_value_length(spark, tmp_path):
    cases = {
        "🙂 Api_Key' : 'madeup-value'": "assign:2:26",
        "password=only-eleven": "",
        f"{HEX}apikey: madeup-value": "hex:0:17,assign:16:36",
    }
    make_corpus(spark, cases).write.parquet(f"{tmp_path}/documents.parquet")
    digests = values(queries.secret_findings(spark, str(tmp_path)), "base_sha256")
    assert digests == [
        hashlib.sha256(base_spans.encode()).hexdigest() for base_spans in cases.values()
    ]


def test_empty_table(spark):
    assert scan_secret_spans(spark, []) == []
