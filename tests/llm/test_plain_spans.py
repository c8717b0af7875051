"""Plainly written personal data against the patterns that define it, on random strings."""

import random
import re

from depotflow.llm.pii import in_order, plain_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, found):
    digits = re.sub(r"\D", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        weighed = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(w // 10 + w % 10 for w in weighed) % 10 == 0
    return True


def test_plain_spans_equal_their_patterns():
    rng, seen = random.Random(5), dict.fromkeys(PATTERNS, 0)
    parts = ["a", "Z", "@", "@b.c", ".", "-", " ", "+", "+1", "(", ")", "0", "25", "7.", "10.0.0.", "4111 1111 ", "1111", "é", "\n", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        want = [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if holds(kind, m[0])]
        assert plain_spans(text) == in_order(want), text
        for kind, _, _ in want:
            seen[kind] += 1
    assert min(seen.values()) > 50
