"""Corpus operators against plain versions of what they compute, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnkit.llm.components import components
from churnkit.llm.decontamination import contamination, drop_contaminated
from churnkit.llm.exact_copies import copies, drop_copies, numbered_rows
from churnkit.llm.grams import shingles
from churnkit.llm.ngram_join import drop_similar, ngram_components, texts_in_clusters
from churnkit.llm.personal_data import Field, find_personal_data, patterned, personal_spans, trained_field
from churnkit.llm.quality import isotonic, score_quality
from churnkit.llm.sharding import in_shards, read_slot_map, rebalance_slot_map, rebalanced, shard_by_bytes, sized_records
from churnkit.llm.similar_sets import linked, partition_keys, similar_sets
from churnkit.llm.token_counts import token_counts
from churnkit.llm.token_files import TokenFile, read_token_files, token_files, write_token_files
from churnkit.llm.unigram import SPACE, Pieces, encode_documents, settled
from churnkit.session import work_dir

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORDS = ["".join(random.Random(k).choices("abcdefgh", k=2 + k % 5)) for k in range(400)]


def made_up(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def changed(words: list[str], seed: int, n: int) -> list[str]:
    words, pick = list(words), random.Random(seed)
    for k in pick.sample(range(len(words)), n):
        words[k] = f"new{seed}x{k}"
    return words


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies at several distances, short, empty and null texts, a repeated row and a null id."""
    base = made_up(1, 150)
    rows = [" ".join(changed(base, s, s % 6)) for s in range(40)] + [" ".join(made_up(s, s)) for s in range(2, 60)]
    rows += ["", None, "one", "One", "one two", " one  two", "one two three", " ".join(made_up(5, 9000)), " ".join(made_up(5, 8999)), "ONE\ttwo\nthree"]
    return [*enumerate(rows), (3, rows[3]), (None, rows[4]), (None, "alone with a null id")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    return frame.withColumns({name: F.lit(1) for name in ("_row", "document", "node", "root", "kept", "contamination_score", "name", "count")})


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (500, 500), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 140)}


def test_similar_sets_share_a_partition_key():
    pick = np.random.Generator(np.random.PCG64(1))
    for percent in (80, 90):
        for _ in range(800):
            both = pick.integers(0, 2**63, pick.integers(1, 200), dtype=np.uint64)
            spare = int(len(both) * (100 - percent) / percent)
            more = pick.integers(0, 2**63, pick.integers(0, spare + 1), dtype=np.uint64)
            cut = pick.integers(0, len(more) + 1)
            a, b = np.unique(np.concatenate((both, more[:cut]))), np.unique(np.concatenate((both, more[cut:])))
            if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
                assert np.intersect1d(partition_keys(a, percent), partition_keys(b, percent)).size


def test_ngram_components_match_all_pairs(docs, texts):
    def grams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    sets = [grams(t) for _, t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((d for (d, _), h in zip(texts, group, strict=True) if h == g and d is not None), default=None) for g in group}
    expected = sorted((d if d is not None else -1, len(s), least[g] if least[g] is not None else -1) for (d, _), s, g in zip(texts, sets, group, strict=True))
    found = ngram_components(docs, 3, 90).na.fill(-1).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == expected
    assert len({g for g in group}) < len(group)


def test_texts_in_clusters_survive_a_full_filter(spark):
    """A filter of few bits lets other texts through to the join, and never drops one that is asked for."""
    texts = spark.createDataFrame([(k % 90 or None, f"text {k % 120}", k % 120) for k in range(300)], "doc_id long, text string, node long")
    clusters = spark.createDataFrame([(k, k % 7) for k in range(0, 120, 3)], "node long, root long")
    for bits in (8, 1 << 16, 1 << 27):
        found = texts_in_clusters(texts, clusters, bits).collect()
        assert sorted((r.node, r.cluster, r.data) for r in found) == [(k, k % 7, f"text {k}") for k in range(0, 120, 3)]


def test_blocked_product_matches_all_pairs():
    sets = [shingles(" ".join(changed(made_up(s % 9, 60), s, s % 7)), 5) for s in range(80)]
    roots = linked(sets, 80)
    for i in range(80):
        for j in range(i):
            if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j])):
                assert roots[i] == roots[j]


def test_known_components_are_kept_and_extended():
    sets = [shingles(" ".join(changed(made_up(1, 60), s, s % 9)), 3) for s in range(40)]
    known = np.array([k % 13 if k < 26 else k for k in range(40)])
    root = linked(sets, 80, known)
    near = {(i, j) for i in range(40) for j in range(i) if known[i] == known[j] or jaccard(sets[i], sets[j]) >= 80}
    assert same_groups(root, near)


def test_large_clusters_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("churnkit.llm.similar_sets.BLOCK_ROWS", 10)
    monkeypatch.setattr("churnkit.llm.similar_sets.PIVOTS", 2)
    sets = [shingles(" ".join(changed(made_up(s % 3 and 1, 60), s, s % 8)), 3) for s in range(150)]
    sets += [shingles(" ".join(made_up(s, 40)), 3) for s in range(200, 230)]
    rows = [(k, int(k % 50 == 0), x.tobytes()) for k, x in enumerate(sets)]
    found = dict(similar_sets(spark.createDataFrame(rows, "node long, cluster long, data binary"), 80).collect())
    near = {(i, j) for i in range(len(sets)) for j in range(i) if rows[i][1] == rows[j][1] and jaccard(sets[i], sets[j]) >= 80}
    assert same_groups(np.array([found.get(k, k) for k in range(len(sets))]), near)


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    shared = len(np.intersect1d(a, b))
    return 100 * shared / (len(a) + len(b) - shared)


def same_groups(root: np.ndarray, links: set[tuple[int, int]]) -> bool:
    """Whether equal roots are just what links connect."""
    group = np.arange(len(root))
    for i, j in links:
        group[group == group[i]] = group[j]
    return len(set(zip(root.tolist(), group.tolist(), strict=True))) == len(set(root.tolist())) == len(set(group.tolist()))


def test_drop_similar_keeps_one_of_each_group(docs, none):
    kept = drop_similar(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert 0 in ids and 6 not in ids and {98, 99} <= ids
    assert drop_similar(none).count() == 0


def test_drop_similar_keeps_unlike_texts_with_null_or_repeated_ids(spark):
    unlike = [" ".join(made_up(s, 40)) for s in range(100, 105)]
    rows = [(None, unlike[0]), (None, unlike[1]), (7, unlike[2]), (7, unlike[3]), (None, unlike[4]), (8, unlike[4] + " more")]
    kept = drop_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted([*unlike[:4], unlike[4] + " more"])


@pytest.mark.parametrize("mark", [F.xxhash64, lambda block: F.octet_length(block).cast("long")], ids=["hash", "blocks that share marks"])
def test_copies_match_grouping_by_text(docs, texts, mark):
    groups: dict[str, list] = {}
    for doc_id, text in texts:
        groups.setdefault(text or "", []).append(doc_id)
    found = copies(numbered_rows(docs.select("doc_id", "text")), 64, mark).collect()
    assert len(found) == len(texts) and sum(r.kept for r in found) == len(groups)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for row in found:
        ids = by_digest[row.text_sha256]
        assert row.group_size == len(ids) and row.keep_id == max((x for x in ids if x is not None), default=None)


def test_drop_copies_keeps_all_columns(docs, none, texts):
    kept = drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({t or "" for _, t in texts})
    assert drop_copies(none).count() == 0


def test_contamination_matches_a_plain_search(spark, docs, texts):
    long = texts[50][1].split()
    items = [(1, " ".join(long[3:25])), (2, "One, two"), (10, " ".join(long[5:15]).upper()), (3, None), (4, ""), (5, "one"), (6, " ".join(made_up(77, 30))), (None, "two THREE")]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    rows = []
    for doc_id, text in texts:
        w, hit, names = words(text), set(), set()
        for name, item in items:
            v = words(item)
            n = min(10, len(v))
            for k in range(len(v) - n + 1 if v else 0):
                for at in range(len(w) - n + 1):
                    if w[at : at + n] == v[k : k + n]:
                        hit |= set(range(at, at + n))
                        names.add("" if name is None else str(name))
        rows.append((-1 if doc_id is None else doc_id, len(w), len(hit), sorted(names)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(docs, benchmark).na.fill(-1).select("doc_id", "contamination").collect()
    assert sorted((r.doc_id, r.contamination.n_words, sum(s.end - s.start for s in r.contamination.spans), r.contamination["items"]) for r in found) == sorted(rows)
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not r[2] for r in rows)
    assert drop_contaminated(docs, benchmark.where("false")).count() == len(rows)


def test_shards_are_even_and_places_have_no_gaps(spark, docs, none):
    maps = work_dir(spark, f"test-maps-{random.random()}")
    found = shard_by_bytes(docs.where("length(text) < 2000"), maps, shards=4, slots=256).collect()
    total, places = [0] * 4, [[] for _ in range(4)]
    for r in found:
        total[r.shard] += r["size"]
        places[r.shard].append(r.slot)
    assert max(total) - min(total) < 0.05 * sum(total)
    assert all(sorted(p) == list(range(len(p))) for p in places)
    old = read_slot_map(spark, maps, 0)
    more = in_shards(sized_records(docs.where("length(text) < 2000"), 256), rebalance_slot_map(docs.where("length(text) < 2000"), maps, 0, 5)).collect()
    new = read_slot_map(spark, maps, 1)
    assert len(old) == len(new) == 256 and read_slot_map(spark, maps, 0) == old and len(more) == len(found)
    assert {r.shard for r in more} == set(range(5)) and all(r.shard == new[r.virtual_slot] for r in more)
    assert sum(a != b for a, b in zip(old, new, strict=True)) < 256 / 2
    assert shard_by_bytes(none, maps + "-none").count() == 0


def test_rebalancing_moves_few_slots():
    load = random.Random(3).choices(range(90, 110), k=1000)
    old = rebalanced([k % 10 for k in range(1000)], load, 10)
    new = rebalanced(old, load, 11)
    total = [sum(x for x, s in zip(load, new, strict=True) if s == k) for k in range(11)]
    assert max(total) - min(total) < 110
    assert sum(a != b for a, b in zip(old, new, strict=True)) < 1.2 * 1000 / 11
    assert set(rebalanced(new, load, 9)) == set(range(9))


ODD = ["a", "B", "é", " ", "  ", "\n", "\t", "'s", "'S", "!", "|", "<|endoftext|>", "<|ENDOFTEXT|>", "12", "Σ", " ", "é", "漢", "😀", ".", "\x1c", "don't", "\r\n"]


@pytest.fixture(scope="module")
def odd_texts(spark):
    pick = random.Random(4)
    rows = [(k, "".join(pick.choices(ODD, k=pick.randint(0, 30)))) for k in range(500)] + [(9000, " ".join(WORDS * 20)), (8000, None), (None, "null id")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


def test_token_counts_equal_the_library(odd_texts):
    rows, docs = odd_texts
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = sorted((d or -1, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for d, t in rows)
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in token_counts(docs, path).collect()) == expected


def test_token_files_hold_the_library_ids_in_order(spark, odd_texts):
    rows, docs = odd_texts
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library, folder = Tokenizer.from_file(path), work_dir(spark, f"test-tokens-{random.random()}")
    write_token_files(docs, folder, path)
    found, start = sorted(read_token_files(spark.newSession(), folder).collect(), key=lambda r: r.start), 0
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    files, dictionary = token_files(spark, folder)
    first = files.orderBy("part").first()
    assert TokenFile(folder, first.name, dictionary)[0].tolist() == np.frombuffer(found[0].ids, "<u4").tolist()
    with pytest.raises(ValueError, match="another dictionary"):
        TokenFile(folder, first.name, b"other")


def test_best_paths_equal_the_library_and_chunks_change_nothing(odd_texts, tmp_path):
    model_pb = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    proto = model_pb.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = 1  # the same pieces and scores, read as a unigram model
    for piece in proto.pieces:
        piece.score = max(piece.score, -50000)  # the library adds scores in 32 bits, which larger ones would blur
    path = str(tmp_path / "unigram.model")
    with open(path, "wb") as file:
        file.write(proto.SerializeToString())
    library, pieces = SentencePieceProcessor(model_file=path), Pieces(path)
    for word in [*WORDS, "theaatble", "the", "ciónmente", "Ünter"]:
        assert np.frombuffer(pieces.words(SPACE + word), "<i4").tolist() == library.encode(word)

    text = (SPACE + SPACE.join(WORDS) + "x" * 90 + SPACE * 3 + "漢😀é")[:1500]
    for size in (5, 40, 700):
        chunks = [(text[k : k + size + 15], min(size, len(text) - k)) for k in range(0, len(text), size)]
        states = settled([pieces.matrix(*c) for c in chunks])
        assert b"".join(pieces.chunk(*c, *s) for c, s in zip(chunks, states, strict=True)) == pieces.words(text)

    rows, docs = odd_texts
    found = encode_documents(docs, path, chunk=300).collect()
    assert all(r.restored for r in found) and {r.doc_id for r in found} == {d for d, _ in rows}
    giant = [i for r in sorted((r for r in found if r.doc_id == 9000), key=lambda r: r.chunk) for i in r.ids]
    assert pieces.decode(np.array(giant)) == " " + dict(rows)[9000]


def test_merged_pieces_equal_the_library(odd_texts):
    rows, docs = odd_texts
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for size in (7, 300):
        found = {}
        for r in sorted(encode_documents(docs, path, chunk=size).collect(), key=lambda r: r.chunk):
            assert r.restored
            found[r.doc_id] = found.get(r.doc_id, []) + r.ids
        assert found == {d: library.encode(t or "") for d, t in rows}


def test_texts_with_space_marks_are_not_restored(spark):
    docs = spark.createDataFrame([(1, f"a{SPACE}b"), (2, "a b"), (3, f"a{SPACE}b" + " c" * 20)], "doc_id long, text string")
    found = encode_documents(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model"), chunk=10).collect()
    assert {r.doc_id for r in found if not r.restored} == {1, 3}


def test_quality_on_held_out_rows(spark):
    good = [(k, " ".join(made_up(k, 20 + k % 50)) + ".") for k in range(300)]
    bad = [(k, " ".join(w + "!!" for w in made_up(k, 20 + k % 50)).upper()) for k in range(300, 500)]
    docs = spark.createDataFrame([*good, *bad, (600, None), (601, ""), (None, "no id")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 300)) for k in range(500)] + [(600, None)], "doc_id long, quality int")
    found = score_quality(docs, labels).collect()
    held = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 500]
    assert len(found) == 503 and all(0 <= r.score <= 1 for r in found)
    assert len(held) > 80 and sum(r.predicted == (r.doc_id < 300) for r in held) > 0.97 * len(held)
    assert {r.score for r in score_quality(docs, labels.where("false")).collect()} == {0.5}


def test_isotonic_averages_neighbours_out_of_order():
    assert isotonic(np.array([1.0, 3.0, 2.0, 2.5, 4.0]), np.ones(5)).tolist() == [1.0, 2.5, 2.5, 2.5, 4.0]


def test_patterns_match_plain_searches():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    pick = random.Random(6)
    for _ in range(5000):
        text = "".join(pick.choices(["a", "b@", "@", ".", "c.d", "_", "1", "22", "255", "-", " ", "+", "4111111111111111", "(", "é", "\n"], k=pick.randint(1, 25)))
        every = sorted((m.start(), m.end(), kind) for kind, p in plain.items() for m in re.finditer(p, text) if kind != "card" or sum(c.isdigit() for c in m[0]) >= 12)
        assert sorted(sum(patterned(text), [])) == every


def test_personal_data_adds_loose_forms_and_no_others(spark):
    # Made-up numbers and addresses.
    rows = [(1, "mail ann.27@mail6.example.com or +1 (407) 555-7710, card 4111111111111111"), (2, "call me at (212) 555 0134 today"), (3, "in 1999 they had 12 dogs"), (4, None), (None, "")]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (1, 0, 1, 1) and found[1].base == found[1].spans
    assert found[2].base == "" and found[2].spans == "phone:11:25"
    assert found[3].spans == found[4].spans == found[None].spans == ""
    assert personal_spans([]) == []


def test_long_lines_are_labelled_in_steps(monkeypatch):
    """Labels don't depend on how texts are batched or cut, and a long line isn't padded onto short ones."""
    # Made-up numbers.
    lines = [["call", "(212)", "555", "0134", "now"], *(["in", str(1900 + k), "call", "me", "at", "(407)", "555", f"77{k % 90 + 10}", "or", "12"] * (1 + k % 4) for k in range(40))]
    field, sizes = trained_field(), []
    whole = [x.tolist() for x in field.decode(lines)]
    assert whole[0] == [0, 4, 4, 4, 0]
    padded = Field._padded
    monkeypatch.setattr(Field, "_padded", lambda self, named: sizes.append(len(named) * max(map(len, named))) or padded(self, named))
    for name, value in (("STEP", 3), ("ROWS", 7), ("CELLS", 50)):
        monkeypatch.setattr(f"churnkit.llm.personal_data.{name}", value)
    assert [x.tolist() for x in field.decode(lines)] == whole and max(sizes) <= 50
    assert len(field.decode([["7"] * 5000, ["7"]])[0]) == 5000
