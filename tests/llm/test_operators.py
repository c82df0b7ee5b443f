"""Corpus operators against plain versions of themselves, on small made-up texts."""

import collections
import random
import re
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadflow.llm import (decontamination, id_coder, language_id, ngram_join, packing, quality_rules,
                          substring_dedup, tables, token_files, tokens, toxicity, url_filters, warc)
from roadflow.llm.tokens import TextEncoder, tokenizer_json

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, odd white space, null, empty, long."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Été", "x\u00a0y", "#*"]
    base = [rng.choices(words, k=rng.choice([3, 30, 60, 200])) for _ in range(40)]
    passage = rng.choices(words, k=50)
    rows = [" ".join(b) for b in base] + [" ".join(b) for b in base[:6]]
    rows += [" ".join(b[:4] + ["edited"] + b[5:]) for b in base]
    rows += [" ".join(b[:20] + passage + b[20:]) for b in base[:8]]
    rows += [None, "", " \n\t ", "one", "one", "a  b\n\nc ", " ".join(passage * 40)]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "s", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def split(text):
    return WORD.findall(text or "")


def test_url_rules_match_a_plain_glob(spark):
    urls = [None, "", "no scheme", "http://EXAMPLE.com/en/a?b", "https://www.example.com/en/", "http://a.net/es/x#y",
            "http://x.org/a.com/", "http://com/", "http://acom/", "http://b.net/fr", "x://h.net/fr/" + "z" * 3000]
    found = url_filters.judge_urls(spark.createDataFrame([(u, 1) for u in urls], "url string, rule int")).collect()
    assert [r.rule for r in found] == [None, None, None, "example.com/en/", "www.example.com/en/", "net/es/", None,
                                       "com/", None, None, "net/fr/"]
    automaton = url_filters.RuleAutomaton((url_filters.Rule("a", "block", "*.b?d/**.jpg"),) * 40)
    assert (automaton.match([".a.bad/x/y.jpg", ".a/.bad/y.jpg", ".bid/.jpg", ""]) >= 0).tolist() == [
        True, False, True, False]


def test_statistics_match_plain_counts(documents):
    for row in quality_rules.with_statistics(documents).collect():
        words = split(row.text)
        grams = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


def test_quality_rules_reject_the_odd_one(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices([f"word{k}" for k in range(900)], k=80)), None, None, "") for i in range(60)]
    rows += [(99, " ".join(f"w{i}###" for i in range(80)), None, None, ""), (98, None, None, None, "")]
    judged = quality_rules.judge_texts(quality_rules.with_statistics(spark.createDataFrame(rows, SCHEMA)),
                                       tables.Workspace(spark, "test"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == {98, 99}


def test_quality_rules_reject_repetition_among_clean_texts(spark):
    """Made-up texts: clean ones, short ones with a refrain, and one that is nearly half repetition."""
    rng = random.Random(2)
    fresh = [" ".join(rng.choices([f"word{k}" for k in range(5000)], k=80)) for _ in range(60)]
    short = [" ".join(text.split()[:47]) + "\nsing it again\n" * 2 for text in fresh[:5]]
    short += ["\n".join([" ".join(text.split()[:42]), " ".join(text.split()[29:42])]) for text in fresh[5:8]]
    short += ["\n".join([" ".join(text.split()[:29]), *[" ".join(text.split()[29:42])] * 2]) for text in fresh[5:8]]
    repetitive = " ".join(fresh[0].split()[:42]) + "\nread more here" * 13
    rows = [(i, text, "en", "s", "") for i, text in enumerate([*fresh, *short, repetitive])]
    judged = quality_rules.judge_texts(quality_rules.with_statistics(spark.createDataFrame(rows, SCHEMA)),
                                       tables.Workspace(spark, "test"))
    assert [(r.doc_id, r.base_failed) for r in judged.where("not kept").collect()] == [(71, False)]


def test_small_sources_are_judged_by_their_own_texts_too(spark):
    """Made-up statistics: in a source of any size, table bars are ordinary if most of its texts have them."""
    rng = random.Random(4)
    sizes = {"plain": 900, "tables": 120, "few": 60}
    rows = [(source, 200, rng.randint(900, 1100), 0 if source == "plain" else rng.randint(25, 35), 0, 0)
            for source, size in sizes.items() for _ in range(size)]
    rows += [(source, 200, 1000, 600, 0, 0) for source in sizes for _ in range(3)]
    stats = spark.createDataFrame(rows, "source string, n_words long, word_chars long, n_symbols long, "
                                        "n_dup_lines long, n_repeat_words long").withColumn("lang", F.lit("en"))
    judged = quality_rules.judge_texts(stats, tables.Workspace(spark, "test"))
    assert {(r.source, r.n_symbols, r["count"]) for r in judged.where("not kept").groupBy(
        "source", "n_symbols").count().collect()} == {(source, 600, 3) for source in sizes}


def test_near_duplicates_match_all_pairs(spark, documents, texts):
    sets = [{tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if (w := split(t)) else set() for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    found = ngram_join.near_duplicates(documents, tables.Workspace(spark, "test")).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {
        (i, len(s), root[i]) for i, s in enumerate(sets)}


def test_repeats_match_plain_windows(spark, documents, texts):
    seen = collections.Counter(tuple(w[i:i + 35]) for t in texts for w in [split(t)] for i in range(len(w) - 34))
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(documents, tables.Workspace(spark, "test")).collect()}
    for key, text in enumerate(texts):
        words = split(text)
        gone = {i + k for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1 for k in range(35)}
        assert found[key].n_removed == len(gone)
        assert split(found[key].text) == [w for i, w in enumerate(words) if i not in gone]
    assert found[texts.index(None)].text is None


def test_benchmark_items_match_plain_search(spark, monkeypatch):
    rng = random.Random(3)
    letters = "abcdeé"
    docs = [" ".join(rng.choices(letters, k=300)) for _ in range(6)] + [None, "", "A, b!c"]
    items = [("1", " ".join(docs[0].split()[5:25])), ("2", "a b c"), ("2", "a b c"), ("3", None), ("4", "?!"),
             ("5", " ".join(rng.choices(letters, k=12)))]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    plain = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")
    windows = collections.defaultdict(set)
    for key, text in items:
        w = plain.findall((text or "").lower())
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[i:i + 10])].add(key)
    for block in (1 << 20, 1):  # at once, and item by item
        monkeypatch.setattr(decontamination, "ITEM_BYTES", block)
        for row in decontamination.find_items(df, bench).collect():
            w = plain.findall((docs[row.doc_id] or "").lower())
            hits = [(i, p) for p in windows for i in range(len(w)) if tuple(w[i:i + len(p)]) == p]
            assert {k for s in row["spans"] for k in range(s.start, s.end)} == {
                i + k for i, p in hits for k in range(len(p))}
            assert set(row["items"]) == {x for _, p in hits for x in windows[p]}


def test_token_ids_equal_those_of_whole_texts(texts):
    odd = [*texts, "a\u3000b c", "a \u00a0b", "x <|endoftext|> y", "l'été  d'or ", "\x85 a b"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = TextEncoder(tokenizer_json(name))
        starts, ids = encoder.encode(pa.array(odd))
        for i, text in enumerate(odd):
            whole = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert ids[starts[i]:starts[i + 1]].tolist() == whole


def test_token_ids_stay_right_when_remembered_pieces_are_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 60)
    rng = random.Random(3)
    parts = [" ", "  ", "\n", " a", " don't", "'s", "\u3000", "\u00e9", " 12", "<|endoftext|>", "\x1c", " word"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = TextEncoder(tokenizer_json(name))
        for _ in range(20):
            odd = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(30)]
            starts, ids = encoder.encode(pa.array(odd))
            for i, text in enumerate(odd):
                whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
                assert ids[starts[i]:starts[i + 1]].tolist() == whole


def test_forgetting_keeps_the_pieces_of_the_last_texts(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 60)
    encoder, met = TextEncoder(tokenizer_json("byte_bpe_50k.json")), []
    joined = encoder._encode_joined
    monkeypatch.setattr(encoder, "_encode_joined", lambda pieces: met.extend(pieces.to_pylist()) or joined(pieces))
    common = "".join(f" common{chr(97 + i)}" for i in range(20))
    for k in range(12):
        text = common + "".join(f" rare{k}x{i}" for i in range(10))
        _, ids = encoder.encode(pa.array([text]))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) <= 60
    assert len(met) == len(set(met)) == 20 + 12 * 10
    encoder.forget_older()
    assert set(encoder.known) == {f" {word}" for word in text.split()}
    assert encoder.encode(pa.array([text]))[1].tolist() == ids.tolist() and len(met) == 140


def test_lower_cased_words_are_encoded_jointly(monkeypatch):
    """Only pieces that white space, marks or letters of another size could change are encoded one by one."""
    encoder, alone = TextEncoder(tokenizer_json("word_bpe_49k.json")), []
    each = encoder._encode_each
    monkeypatch.setattr(encoder, "_encode_each", lambda pieces: alone.extend(pieces.to_pylist()) or each(pieces))
    texts = [f" A{chr(c)}b x{chr(c)}, 9{chr(c)}'S" for c in range(33, 0x250)] + [" DON'T </w> a<|ENDOFTEXT|>b c<|endoftext|>"]
    starts, ids = encoder.encode(pa.array(texts))
    plain = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [e.ids for e in plain]
    assert " A\u0130b" in alone and " A\u00e9b" not in alone and " DON'T" not in alone


def test_capitals_marks_and_lines_do_not_make_new_words(monkeypatch):
    encoder, met = TextEncoder(tokenizer_json("word_bpe_49k.json")), []
    for name in ("_encode_each", "_encode_joined"):
        encode = getattr(encoder, name)
        monkeypatch.setattr(encoder, name, lambda pieces, encode=encode: met.extend(pieces.to_pylist()) or encode(pieces))
    texts = [" river River, RIVER. \u00e9t\u00e9, river\nRiver's river\u0301 7river"]
    starts, ids = encoder.encode(pa.array(texts))
    assert ids.tolist() == encoder.tokenizer.encode(texts[0], add_special_tokens=False).ids and starts.tolist() == [0, len(ids)]
    assert sorted(met) == sorted([" river", ",", ".", " \u00e9t\u00e9", "'s", " river\u0301", " 7", "river"])


def test_packing_places_every_id_once(spark, documents, texts):
    definition = tokenizer_json("byte_bpe_50k.json")
    rows = packing.pack(documents, tables.Workspace(spark, "test"), definition, length=256).collect()
    encoder = TextEncoder(definition)
    for key, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == key), key=lambda r: r.start)
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert np.concatenate([np.frombuffer(r.ids, "<u2") for r in own]).tolist() == ids
    sizes = collections.Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    assert max(sizes.values()) == 256 and sum(n < 256 for n in sizes.values()) <= 1


def test_token_files_round_trip(spark, documents, texts):
    work = tables.Workspace(spark, "test")
    files = work.store(token_files.write_tokens(documents, work.path + "/f", tokenizer_json("word_bpe_49k.json")), "n")
    rows = token_files.read_tokens(files, work.path + "/f").orderBy("start").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    encoder = TextEncoder(tokenizer_json("word_bpe_49k.json"))
    assert [np.frombuffer(r.ids, "<u2").tolist() for r in rows] == [
        encoder.tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]


def test_changed_token_file_is_refused():
    ids = np.random.default_rng(0).integers(0, 60000, 3 * id_coder.BLOCK + 5).astype(np.uint16)
    data = token_files.to_bytes(np.array([7]), np.array([len(ids)]), ids)
    assert (token_files.from_bytes(data)[2] == ids).all()
    for at in (40, len(data) // 2, len(data) - 4000):
        changed = bytearray(data)
        changed[at] ^= 4
        with pytest.raises((token_files.DamagedFile, ValueError, IndexError)):
            token_files.from_bytes(bytes(changed))


@pytest.mark.parametrize("ids", [
    np.array([5]), np.zeros(5000), np.arange(60_000), np.random.default_rng(1).integers(0, 1 << 16, 700_000),
    np.random.default_rng(2).zipf(1.3, 100_000) % 50_000, np.tile(np.random.default_rng(3).integers(0, 900, 700), 30)])
def test_coded_ids_are_read_back_and_each_block_alone(ids):  # made-up ids
    ids = ids.astype(np.uint16)
    found, chance = id_coder.id_chances(ids)
    words, sizes, rests = id_coder.encode(ids, found, chance)
    assert (id_coder.decode(words, sizes, rests, found, chance)[:len(ids)] == ids).all()
    last = slice(len(sizes) - 1, None)
    alone = id_coder.decode(words[sizes[:-1].sum():], sizes[last], rests[last], found, chance)
    block = ids[(len(sizes) - 1) * id_coder.BLOCK:]
    assert (alone[:len(block)] == block).all()


def test_coding_makes_few_calls_for_each_step():
    """All blocks of a file take a step together, so numpy calls are most of what coding costs."""
    ids = (np.random.default_rng(0).zipf(1.3, 3 * id_coder.BLOCK) % 50_000).astype(np.uint16)  # made-up ids
    calls = collections.Counter()
    sys.setprofile(lambda frame, event, what: calls.update([event]))
    try:
        token_files.from_bytes(token_files.to_bytes(np.array([7]), np.array([len(ids)]), ids))
    finally:
        sys.setprofile(None)
    assert calls["c_call"] < 70 * id_coder.BLOCK


def test_archives_round_trip_with_revisits(spark):
    big = "<p>é</p>" * 300
    pages = [(1, "http://a/\n", big), (2, None, big), (3, "http://b/", big), (4, "http://c/", None), (None, "u", "x")]
    warc.register(spark)
    work = tables.Workspace(spark, "test")
    rows = warc.with_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"), work)
    rows.write.format("warc").mode("append").save(work.path + "/w")
    back = spark.read.format("warc").load(work.path + "/w")
    found = {r.record_id: r for r in back.collect()}
    assert found["<urn:page:1>"].refers_to == "<urn:page:3>" and found["<urn:page:1>"].payload is None
    assert bytes(found["<urn:page:3>"].payload).decode() == big and found["<urn:page:2>"].payload_bytes == len(big.encode())
    assert found["<urn:page:4>"].payload_bytes == 0 and bytes(found["<urn:page:>"].payload) == b"x"
    assert back.where("record_type = 'revisit'").count() == 2
    headers = spark.read.format("warc").option("payload", "false").load(work.path + "/w")
    assert headers.where("payload is null and payload_bytes > 1000").count() == 3


def test_archives_keep_what_was_written_before(spark, tmp_path):
    warc.register(spark)

    def write(page: int, mode: str, folder: str) -> set[str]:
        rows = spark.createDataFrame([(page, "http://a/", "x")], "page_id long, url string, html string")
        records = warc.with_revisits(rows, tables.Workspace(spark, "test"))
        records.write.format("warc").mode(mode).save(f"{tmp_path}/{folder}")
        return {r.record_id for r in spark.read.format("warc").load(f"{tmp_path}/{folder}").collect()}

    assert [len(write(page, "append", "own")) for page in (1, 2, 3)] == [1, 2, 3]
    assert write(4, "overwrite", "own") == {"<urn:page:4>"}
    assert write(5, "append", "own") == {"<urn:page:4>", "<urn:page:5>"}
    (tmp_path / "other").mkdir()
    for archive in (tmp_path / "own").glob("*.warc.gz"):
        (tmp_path / "other" / archive.name).write_bytes(archive.read_bytes())
    assert len(write(6, "append", "other")) == 6


def test_languages_and_toxicity_on_held_out_documents(spark, sf001):
    languages = language_id.document_languages(spark, sf001).where("held_out").join(
        tables.read(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scored = toxicity.scored_documents(spark, sf001).where("held_out").join(tables.read(spark, sf001, "labels"), "doc_id")
    found = {r.toxic: r for r in scored.groupBy("toxic").agg(F.avg("score").alias("mean"), F.avg("predicted").alias("marked")).collect()}
    assert found[1]["mean"] > found[0]["mean"] + 0.2 and found[0]["marked"] < 0.02


def test_few_or_no_toxic_labels_leave_clean_texts_alone(spark):
    """Made-up texts: nothing tells the one or two labelled ones from the others."""
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices([f"word{k}" for k in range(600)], k=50))) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for toxic in ([], [3], [3, 4]):
        labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(20)], "doc_id long, toxic int")
        scored = toxicity.score(documents, toxicity.train(documents, labels)).where("predicted = 1").collect()
        assert {r.doc_id for r in scored} <= set(toxic)


def test_texts_from_one_template_are_no_duplicates(spark):
    """Made-up texts that share nearly three quarters of their shingles, beside two real copies."""
    template = [f"t{i}" for i in range(740)]
    rows = [(i, " ".join(template + [f"u{i}x{k}" for k in range(125)])) for i in range(60)]
    rows += [(100, rows[0][1] + " end"), (101, rows[1][1].replace("t5 ", "T5  "))]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = ngram_join.near_duplicates(df, tables.Workspace(spark, "test")).where("doc_id != component_id").collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(100, 0), (101, 1)]


def test_no_pages_make_empty_archives(spark):
    warc.register(spark)
    work = tables.Workspace(spark, "test")
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.with_revisits(none, work).write.format("warc").mode("append").save(work.path + "/none")
    assert spark.read.format("warc").load(work.path + "/none").count() == 0
    assert url_filters.judge_urls(none).count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    work = tables.Workspace(spark, "test")
    assert ngram_join.near_duplicates(none, work).count() == 0
    assert substring_dedup.remove_repeats(none, work).count() == 0
    assert packing.pack(none, work, tokenizer_json("byte_bpe_50k.json")).count() == 0
    assert quality_rules.judge_texts(quality_rules.with_statistics(none), work).count() == 0
    assert language_id.identify(none, language_id.train(none)).count() == 0
    files = work.store(token_files.write_tokens(none, work.path + "/f", tokenizer_json("word_bpe_49k.json")), "n")
    assert token_files.read_tokens(files, work.path + "/f").count() == 0
