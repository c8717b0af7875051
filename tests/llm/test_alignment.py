"""Token alignment against sets of byte offsets, with ids from the tokenizers' own libraries."""

import hashlib
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from depotflow.llm import alignment
from depotflow.llm.jobs import piece_model, tokenizer_file


def byte_ends(tokens):
    return np.cumsum([len(t) for t in tokens]).tolist()


def plain_alignment(texts):
    """Rows as the operator returns them, from offsets compared one by one."""
    first = Tokenizer.from_file(tokenizer_file())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    rows, links = [], []
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False), second.encode(text or "")
        spelled = b"".join(bytes([i - 3]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b)
        if not text or spelled != (" " + text).encode():
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        ends_a = byte_ends(["x" * len(token) for token in a.tokens])  # one character stands for each byte
        ends_b = byte_ends([b"x" if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b])
        common = sorted(set(ends_a) & set(ends_b))
        groups = [(",".join(str(i) for i, e in zip(a.ids, ends_a) if low < e <= high), ",".join(str(i) for i, e in zip(b, ends_b) if low < e <= high))
                  for low, high in zip([0, *common], common)]
        rows.append((len(a.ids), len(b), len(common), hashlib.sha256(";".join(map("|".join, groups)).encode()).hexdigest()))
        links.append([(a.ids[ends_a.index(e)], b[ends_b.index(e)]) for e in common])
    count = Counter(pair for doc in links for pair in doc)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    return [(n_a, n_b, n, len(doc), sum(count[p] == most[p[1]] for p in doc), sum(count[p] for p in doc), digest)
            for (n_a, n_b, n, digest), doc in zip(rows, links)]


def test_alignment_equals_brute_force(spark):
    rng = random.Random(8)
    parts = ["tokenizer", " alignment", "ing", " the", "  ", "\n\n", "\t", "é", "ß", "日本語", "🙂", "naïve", "1234", "!?", "<|endoftext|>", "<s>", "<0x41>", "Ω", "don't"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(300)]
    texts += [None, "", " ", "\n", "a▁b", "x" * 3000, " " * 3000, "word " * 5000, *texts[:50]]
    rows = [(i, t, 1, "p") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int, links string").repartition(7)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
           for r in alignment.align_tokens(docs, tokenizer_file(), piece_model()).collect()}
    want = plain_alignment(texts)
    assert [got[i] for i in range(len(texts))] == want
    assert want[texts.index("a▁b")] == (0, 0, 0, 0, 0, 0, "") and max(w[3] for w in want) > 4000
    assert alignment.align_tokens(docs.limit(0), tokenizer_file(), piece_model()).count() == 0


def test_galloping_finds_every_place():
    rng = np.random.default_rng(3)
    for n in (1, 2, 50, 1000):
        ends = np.unique(rng.integers(0, 3 * n, n))
        wanted = rng.integers(0, ends[-1] + 1, 400)
        found = alignment.gallop(ends, wanted, rng.integers(0, len(ends), 400))
        assert found.tolist() == np.searchsorted(ends, wanted).tolist()


def test_every_linked_pair_has_its_own_number():
    vocab = alignment.Vocabularies.load(tokenizer_file(), piece_model())
    second = vocab.second_ids()
    pairs = [(a, b) for b, word in enumerate(vocab.b[:3000]) for a in range(0, 50256, 97) if word and vocab.a[a].endswith(word) or word.endswith(vocab.a[a])
             if word and vocab.a[a]]
    a, b = np.array(pairs).T
    numbers = vocab.pair(a, b)
    assert len(set(numbers.tolist())) == len(pairs) > 1000 and numbers.max() < vocab.n_pairs and (second[numbers] == b).all()
