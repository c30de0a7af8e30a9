"""Tokenizer alignment against the libraries on whole texts and all pairs of pieces, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnkit.llm import alignment
from churnkit.llm.alignment import align_tokenizers, aligned_texts, link_scores, pair_counts

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
LETTERS = "aeinorst ABZé漢🙂.,-'\"0123\n\t  \x00\x85\x1c"


@pytest.fixture(scope="module")
def rows():
    """Words, odd white space, special strings, marks that the piece model changes, copies and missing texts."""
    pick = random.Random(2)
    texts = ["".join(pick.choices(LETTERS, k=pick.randrange(1, 90))) for _ in range(150)]
    texts += ["The quick brown fox's tokenization, unbelievably!"] * 40
    texts += ["", None, " ", "   ", " a", "a ", "a  b   c", "<|endoftext|> </s> <s>", "mark ▁ here", "x▁y", "ordinary words " * 400, "ﬁ ｆｕｌｌ", "́a", "q" * 3000]
    return [*enumerate(texts), (3, texts[3]), (None, "a null id")]


def ends(pieces):
    total, found = 0, []
    for piece in pieces:
        total += len(piece)
        found.append(total)
    return found


def expected(rows):
    left, right = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    left.encode_special_tokens = True

    def cut(text):
        if not text:
            return None
        data = (" " + text).encode()
        found = left.encode(" " + text, add_special_tokens=False)
        b = right.encode(text)
        b_bytes = [bytes([int(p[3:5], 16)]) if right.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(b, map(right.id_to_piece, b), strict=True)]
        if b"".join(b_bytes) != data or sum(map(len, found.tokens)) != len(data):
            return None
        a_ends, b_ends = ends(found.tokens), ends(b_bytes)
        both = sorted(set(a_ends) & set(b_ends))
        groups = [([i for i, e in zip(found.ids, a_ends, strict=True) if lo < e <= hi], [i for i, e in zip(b, b_ends, strict=True) if lo < e <= hi]) for lo, hi in zip([0, *both], both, strict=False)]
        links = [(i, j) for i, e, n in zip(found.ids, a_ends, map(len, found.tokens), strict=True) for j, f, m in zip(b, b_ends, map(len, b_bytes), strict=True) if e - n < f and f - m < e]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        return len(a_ends), len(b_ends), len(groups), links, hashlib.sha256(text.encode()).hexdigest()

    cuts = {text: cut(text) for text in {t for _, t in rows}}
    counts, top = Counter(), defaultdict(int)
    for _, text in rows:
        counts.update(set(cuts[text][3]) if cuts[text] else ())
    for (a, _), n in counts.items():
        top[a] = max(top[a], n)
    found = []
    for doc_id, text in rows:
        if cuts[text] is None:
            found.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
        else:
            a, b, groups, links, digest = cuts[text]
            found.append((doc_id, a, b, groups, len(links), sum(counts[x] == top[x[0]] for x in links), sum(counts[x] for x in links), digest))
    return sorted(found, key=str)


def test_measures_match_the_libraries_on_whole_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).withColumns({name: F.lit(1) for name in ("digest", "copies", "link", "n_a")})
    assert sorted(map(tuple, align_tokenizers(docs, *FILES).collect()), key=str) == expected(rows)


def test_pairs_in_portions_give_the_same_scores(spark, rows, monkeypatch):
    monkeypatch.setattr(alignment, "PAIRS", 50)
    aligned = aligned_texts(spark.createDataFrame(rows, "doc_id long, text string"), *FILES)
    pairs = pair_counts(aligned, *FILES)
    whole, parts = (sorted(map(tuple, link_scores(aligned, pairs, *FILES, most=n).collect())) for n in (10**9, 100))
    assert whole == parts and len(whole) > 100


def test_tables_without_texts_or_rows(spark):
    for rows in ([], [(1, None), (2, "")]):
        found = align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string"), *FILES).orderBy("doc_id").collect()
        assert [(r.doc_id, r.n_links, r.groups_sha256) for r in found] == [(d, 0, "") for d, _ in rows]
