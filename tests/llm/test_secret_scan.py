"""Secret scans against a plain search of every text (all credentials are made up for the tests)."""

import hashlib
import random
import re

from depotflow.llm import secret_scan
from depotflow.llm.jobs import leaked_secrets

KINDS = {"assign": r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}


def plain_search(text):
    found = []
    for rank, (kind, pattern) in enumerate(KINDS.items()):
        for m in re.finditer(pattern, text or "", re.I if kind == "assign" else 0):
            if len(m[1]) >= 12 if kind == "assign" else len(m[0]) >= {"access": 18, "hex": 16}[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_spans_equal_brute_force(spark, scratch):
    rng = random.Random(4)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ": ", '": "', " = '", "AKIA", "ABCDEFGH12345678", "0123456789abcdef",
             "deadbeef", "x", " ", "\n", "é", "日本", "🙂", "==", "short", "a-long.value/1+2_3"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)]
    texts += [None, "", "token=secret:abcdefghijklmno", "🙂" * 50 + " " + "a" * 40, "password: " + "k" * 200_000, "ab12" * 50_000, *texts[:100]]
    rows = [(i, t, "r", "b", 1) for i, t in enumerate(texts)] + [(0, texts[0], "r", "b", 1), (None, texts[1], None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, row string, blob string, rules int").write.parquet(f"{scratch}/documents.parquet")
    got = leaked_secrets(spark, scratch, f"{scratch}/ledger").collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[1 if r.doc_id is None else r.doc_id]
        want = plain_search(text)
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in want)
        assert (r.spans, r.base_sha256) == (listed, hashlib.sha256(listed.encode()).hexdigest()), text
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == kind for s in want) for kind in KINDS]
        assert r.blob == hashlib.sha256((text or "").encode()).hexdigest()


def test_only_unseen_texts_and_rules_are_scanned(spark, scratch):
    def scan(rows, rules=secret_scan.RULES):
        files = spark.createDataFrame(rows, "path string, version int, text string")
        found = secret_scan.scan_versions(files, scratch, ["path", "version"], rules=rules).collect()
        ledger = secret_scan.read_ledger(spark, scratch).collect()
        return {(r.path, r.version): [s.kind for s in r.found] for r in found}, sorted(len(r.rules) for r in ledger)

    key, other = "token = abcdefgh12345678", "AKIA" + "Z" * 16
    first = [("a", 1, key), ("a", 2, "clean"), ("b", 1, key)]
    assert scan(first) == ({("a", 1): ["assign"], ("a", 2): [], ("b", 1): ["assign"]}, [3, 3])
    found, ledger = scan([*first, ("c", 1, other), ("c", 2, "clean")])
    assert found[("c", 1)] == ["access"] and found[("b", 1)] == ["assign"] and ledger == [3, 3, 3]
    changed = (*secret_scan.RULES[:2], secret_scan.Rule("hex", "[0-9a-f]{8,}"))
    assert scan(first, changed) == ({("a", 1): ["assign", "hex"], ("a", 2): [], ("b", 1): ["assign", "hex"]}, [1, 1, 3, 3, 3])
    assert scan([], changed) == ({}, [1, 1, 3, 3, 3])
