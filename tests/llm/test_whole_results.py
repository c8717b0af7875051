"""Line removal and decontamination against versions that compare everything with everything (texts are made up)."""

import random

from depotflow.llm import decontaminate, lines


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_removal(texts):
    """Each text without the lines that are linked, by allowed edits, to one that comes earlier."""
    places = [(doc, place, line) for doc, text in enumerate(texts) for place, line in enumerate(text.split("\n")) if line.strip()]
    distinct = sorted({line for _, _, line in places})
    root = {line: line for line in distinct}

    def find(line):
        while root[line] != line:
            line = root[line]
        return line
    for a in distinct:
        for b in distinct:
            n = min(len(a), len(b))
            if a < b and abs(len(a) - len(b)) <= 2 and n >= 15 and edit_distance(a, b) <= (2 if n >= 30 else 1):
                root[find(a)] = find(b)
    seen, gone = set(), set()
    for doc, place, line in places:
        if find(line) in seen:
            gone.add((doc, place))
        seen.add(find(line))
    return ["\n".join(line for place, line in enumerate(text.split("\n")) if (doc, place) not in gone) for doc, text in enumerate(texts)]


def test_removed_lines_equal_brute_force(spark):
    rng = random.Random(6)
    stock = ["".join(rng.choices("abcd efgh", k=n)).strip() or "x" for n in range(8, 48) for _ in range(2)]

    def changed(line):
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(line))
            line = rng.choice([line[:at] + line[at + 1:] or "a", line[:at] + "!" + line[at:], line[:at] + "?" + line[at + 1:]])
        return line
    texts = ["\n".join(changed(rng.choice(stock)) if rng.random() < 0.8 else "" for _ in range(rng.randrange(1, 8))) for _ in range(120)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()}
    want = plain_removal(texts)
    assert [got[i] for i in range(len(texts))] == want and sum(a != b for a, b in zip(texts, want)) > 50


def test_very_long_lines_are_compared_in_small_portions():
    import numpy as np
    size = np.array([10] * 5000 + [3_000_000] * 3)
    portions = [*lines._portions(np.arange(len(size)), size)]
    assert np.concatenate(portions).tolist() == list(range(len(size)))
    assert all(len(p) == 1 or len(p) * size[p[-1]] <= lines.CELLS for p in portions) and len(portions) < 20


def test_alike_lines_are_verified_many_at_once(monkeypatch):
    """Groups of 40 lines that differ in three characters, so that no pair is linked and all have to be verified."""
    import numpy as np
    rng, calls, verify = random.Random(4), [], lines.within_edits
    monkeypatch.setattr(lines, "within_edits", lambda left, right, edits: calls.append(len(left)) or verify(left, right, edits))
    stock = ["".join(rng.choices("abcdefgh", k=60)) for _ in range(5)]
    text = np.array([line[:10] + chr(65 + n) + line[10:30] + chr(65 + n) + line[30:50] + chr(65 + n) + line[50:] for line in stock for n in range(40)], object)
    sign = np.zeros(len(text), np.uint64)  # alike, so that only length and text tell lines apart
    forest = lines.link_near_lines(text, sign, np.repeat(np.arange(5), 40), 2, 30)
    assert not len(forest.joins(np.arange(len(text)))) and sum(calls) == 5 * 40 * 39 // 2 and len(calls) <= 8
    near = np.array([stock[0] + "x" * n for n in range(40)], object)
    assert len(lines.link_near_lines(near, sign[:40], np.zeros(40, int), 2, 30).joins(np.arange(40))) == 39


def test_edits_of_very_short_lines_equal_brute_force():
    rng = random.Random(5)
    left, right = (["".join(rng.choices("ab", k=rng.randrange(7))) for _ in range(2000)] for _ in range(2))
    for edits in range(4):
        assert lines.within_edits(left, right, edits).tolist() == [edit_distance(a, b) <= edits for a, b in zip(left, right)]


def test_keys_of_different_lines_are_found_in_packets():
    import numpy as np
    rng = np.random.default_rng(6)
    rows = rng.integers(0, 50, (120, 2)).astype(np.uint64)
    kept = lines.two_of_each(rows)
    assert {*map(tuple, kept.tolist())} <= {*map(tuple, rows.tolist())}
    for key in range(50):
        assert (kept[:, 0] == key).sum() == min(2, len({*rows[rows[:, 0] == key, 1].tolist()}))
    assert len(lines.two_of_each(rows[:0])) == 0


def plain_overlap(text, item):
    """Whether 12 words in a row of the item recur with two replaced, or a shorter item word for word."""
    window, replaced = (12, 2) if len(item) >= 12 else (len(item), 0)
    return window >= 5 and any(sum(a != b for a, b in zip(text[i:i + window], item[j:j + window])) <= replaced
                               for i in range(len(text) - window + 1) for j in range(len(item) - window + 1))


def test_contaminated_documents_equal_brute_force(spark):
    rng = random.Random(9)
    words = [a + b for a in "ba ce di fo gu".split() for b in "rn st lk".split()]
    items = [rng.choices(words, k=n) for n in (1, 3, 4, 5, 6, 8, 9, 11, 12, 13, 15, 20, 30)]
    texts = []
    for k in range(400):
        item = [*items[k % len(items)]]
        for at in rng.sample(range(len(item)), min(len(item), rng.randrange(4))):
            item[at] = "other"
        first = rng.randrange(1 + max(0, len(item) - 12))
        texts.append(rng.choices(words, k=rng.randrange(9)) + item[first:first + rng.randrange(5, 30)] + rng.choices(words, k=rng.randrange(9)))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.contaminated_passages(docs, bench).collect()}
    want = {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items) if plain_overlap(text, item)}
    assert got == want and len({j for _, j in want}) == 10
