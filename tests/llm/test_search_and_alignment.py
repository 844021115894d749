"""Ranked search, repeated bytes and token alignment against plain-Python statements of their rules.

All texts are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from tagpulse.llm import alignment, lexical_search, repeated_bytes
from tagpulse.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, row long, item string, anchor int, block string"
ODD = [None, "", None, "  \n ", "word", "word", "Word-word", "é ß 日本 \U0001f600 \x00\x1c", "long " * 5_000, "a" * 3_000, "ab" * 150]


def documents(spark, texts):
    """A row per text, with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, None, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, n):
    return " ".join("".join(rng.choice("aBcdeé") for _ in range(rng.randint(1, 4))) for _ in range(n))


def ranked_by_hand(texts, items, k):
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts = [Counter(split.findall((t or "").translate(lower))) for t in texts]
    holding = Counter(t for c in counts for t in c)
    n_docs, n_terms = sum(map(bool, counts)), sum(sum(c.values()) for c in counts)
    rows = set()
    for item_id, text in items:
        scores = []
        for i, c in enumerate(counts):
            size = 75 + 25 * sum(c.values()) * n_docs // max(1, n_terms)
            score = 0
            for t in split.findall((text or "").translate(lower)):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 12 * size))
            scores.append((-score, i))
        rows |= {(item_id, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0}
    return rows


def test_ranked_search_finds_the_best(spark):
    rng = random.Random(3)
    texts = ODD + [sentence(rng, rng.randint(1, 60)) for _ in range(300)]
    texts += texts[20:60]  # equal scores
    items = [(i, sentence(rng, rng.randint(1, 30))) for i in range(25)] + [(30, None), (31, ""), (32, "word word nowhere"), (33, texts[40])]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    expected = ranked_by_hand(texts, items, 7)
    for block_items in (1000, 6):
        found = lexical_search.search(documents(spark, texts), table, k=7, block_items=block_items).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert lexical_search.search(documents(spark, texts).limit(0), table).count() == 0
    assert lexical_search.search(documents(spark, texts), table.limit(0)).count() == 0


def test_suffixes_come_in_order():
    rng = np.random.default_rng(4)
    rows = rng.choice(np.array([0, 1, 255], np.uint8), (2000, 24))
    rows[::3], rows[1::3, :18] = rows[5], rows[7, :18]
    order = repeated_bytes.deep_shallow_order(rows)
    assert [rows[i].tobytes() for i in order] == sorted(r.tobytes() for r in rows)


def test_repeated_bytes_go(spark):
    rng = random.Random(5)
    passages = [sentence(rng, rng.randint(60, 150)) for _ in range(6)]
    texts = list(ODD)
    for _ in range(120):
        text = sentence(rng, 40) + rng.choice(passages) + sentence(rng, rng.randint(0, 40))
        at = rng.randrange(len(text))
        texts.append(text[:at] + "Z" + text[at + 1 :] if rng.random() < 0.5 else text[at:])
    texts += texts[20:23]
    raw = [(t or "").encode() for t in texts]
    windows = Counter(t[i : i + 200] for t in raw for i in range(len(t) - 199))
    for group_rows in (5000, 20):  # sorted, and settled by hashes
        cut = repeated_bytes.shortened_texts(documents(spark, texts), group_rows=group_rows).collect()
        cut = {r["text_md5"]: (r["n_removed"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in cut}
        for text in raw:
            gone = bytearray(len(text))
            for i in range(len(text) - 199):
                if windows[text[i : i + 200]] > 1:
                    gone[i : i + 200] = b"\1" * 200
            spans = [m.span() for m in re.finditer(b"\1+", bytes(gone))]
            expected = (sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g))
            assert cut.get(md5(text).hexdigest(), (0, [], text)) == expected
    assert repeated_bytes.shortened_texts(documents(spark, texts).limit(0)).count() == 0


def test_tokens_align_like_whole_texts(spark):
    files = [tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rng = random.Random(6)
    texts = ODD + ["a  b", " a", "a \n b\n", "x<s>y <|endoftext|>", "▁q", "ﬁ ½ Å", "\tb\r\n }\r\n  x\r y\t  z \t", "　a  b \xa0  c\n\n\n d", "it's  'tis"]
    texts += ["".join(rng.choice(" \n\r\tab'é.1日\x1c") for _ in range(rng.randint(1, 40))) for _ in range(300)]
    texts += [sentence(rng, 50) for _ in range(50)]
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = alignment._byte_letters()
    expected, uses = {}, Counter()
    for i, text in enumerate(texts):
        ids_a, ids_b = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(letters[c] for c in a.id_to_token(t)) for t in ids_a]
        names = [b.id_to_piece(t) for t in ids_b]
        bytes_b = [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x..>", n) else n.replace("▁", " ").encode() for n in names]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            expected[i] = (0, 0, [], "")
            continue
        owners_a, owners_b = ([k for k, t in enumerate(tokens) for _ in t] for tokens in (bytes_a, bytes_b))
        links = sorted(set(zip(owners_a, owners_b, strict=True)))
        groups, start = [], (0, 0)
        for at in range(1, len(owners_a) + 1):
            if at == len(owners_a) or (owners_a[at] != owners_a[at - 1] and owners_b[at] != owners_b[at - 1]):
                stop = (owners_a[at - 1] + 1, owners_b[at - 1] + 1)
                sides = (",".join(map(str, ids[x:y])) for ids, x, y in zip((ids_a, ids_b), start, stop, strict=True))
                groups.append("|".join(sides))
                start = stop
        expected[i] = (len(ids_a), len(ids_b), [(ids_a[x], ids_b[y]) for x, y in links], ";".join(groups))
        uses.update(expected[i][2])
    best = defaultdict(int)
    for (_, second), n in uses.items():
        best[second] = max(best[second], n)
    for block_links in (1_000_000, 500):
        rows = alignment.align_documents(documents(spark, texts), *files, block_links=block_links).collect()
        assert len(rows) == len(texts)
        for r in rows:
            n_a, n_b, links, groups = expected[r["doc_id"]]
            n_best = sum(uses[link] == best[link[1]] for link in links)
            digest = sha256(groups.encode()).hexdigest() if groups else ""
            n_groups = groups.count(";") + 1 if groups else 0
            assert tuple(r)[1:] == (n_a, n_b, n_groups, len(links), n_best, sum(uses[link] for link in links), digest)
    assert alignment.align_documents(documents(spark, texts).limit(0), *files).count() == 0


def test_stored_alignments_have_a_row_per_document(spark, scratch, monkeypatch):
    monkeypatch.setattr(alignment, "work_dir", lambda *_: scratch)
    files = [tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rng = random.Random(8)
    texts = [sentence(rng, 30) for _ in range(50)]
    assert alignment.align_documents(documents(spark, texts), *files).count() == 50
    rows = spark.read.parquet(f"{scratch}/blocks").where("place IS NULL")
    assert sorted(r["doc_id"] for r in rows.collect()) == list(range(50))


def test_new_pieces_of_many_texts_are_encoded_together():
    table = alignment.PieceAlignments(*[tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")])
    rng = random.Random(9)
    texts = [*ODD, "a\na\na", "▁q", *(sentence(rng, 30) for _ in range(100))]
    alone = [next(table.portions(pa.array([text]))) for text in texts]
    table.clear()
    calls, encode = [], table.b.encode
    table.b.encode = lambda pieces, **options: calls.append(len(pieces)) or encode(pieces, **options)
    assert list(table.portions(pa.array(texts))) == alone
    assert len(calls) == 2  # once more without the piece whose bytes change
