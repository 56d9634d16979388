"""Each text operator against a plain recomputation, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from returnflow.llm import decontaminate, fingerprints, jaccard, language_model, mixing, passages, token_counts, toxicity

SYLLABLES = ["ba", "de", "ki", "lo", "mu", "ra", "si", "to", "ve", "zu"]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n)]
    return " ".join(w + "." * (k % 9 == 8) for k, w in enumerate(words))


def edited(text: str, seed: int, changes: int) -> str:
    words, draw = text.split(), random.Random(seed)
    for _ in range(changes):
        words[draw.randrange(len(words))] = "changed"
    return " ".join(words)


BASE = prose(1, 150)
TEXTS = [None, "", " \t\n", "one", "One", "a b c", prose(2, 3000), "x" * 200_000, "ähnlich É  é ▁ 日本", BASE, BASE,
         BASE.upper(), *(edited(BASE, k, k % 12) for k in range(40)), *(prose(k, 30 + k) for k in range(100, 130))]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with extra columns whose names clash with those the operators use."""
    rows = [(3 * k, t, None if k % 7 == 0 else f"s{k % 3}", k, "x", k, k) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, size int, key string, component_id int, n_sentences int").repartition(3)


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def shingle_set(text: str | None, width: int) -> set:
    w = words(text)
    return {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (2, 60), (1, 100)])
def test_components_equal_brute_force(docs, width, percent):
    sets = {3 * k: shingle_set(t, width) for k, t in enumerate(TEXTS)}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = jaccard.jaccard_components(docs, width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        k: (len(s), find(k)) for k, s in sets.items()}


def test_blocks_of_large_cells_and_clusters_lose_no_link(docs, monkeypatch):
    whole = {tuple(r) for r in jaccard.jaccard_components(docs, 3, 80).collect()}
    monkeypatch.setattr(jaccard, "_BLOCK_POINTS", 300)
    monkeypatch.setattr(jaccard, "_BLOCK_SHINGLES", 500)
    assert {tuple(r) for r in jaccard.jaccard_components(docs, 3, 80).collect()} == whole


def test_mix_reaches_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {3 * k: len(words(t)) for k, t in enumerate(TEXTS)}
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert sum(r["taken"] % max(r["size"], 1) > 0 for r in own) <= 1
    assert sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect())) == sorted(map(str, rows))


def test_targets_are_reshared(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 1000)], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (3.0, 1.0, 2.0), 1.5, 2).collect()}
    rate = (1.5 * 2110 - 20 - 200) / 5
    assert found == pytest.approx({"a": 20, "b": 200, "c": 2 * rate, None: 3 * rate} if 3 * rate <= 2000 else found)
    assert sum(found.values()) == pytest.approx(1.5 * 2110)


def test_leaks_are_found_and_clean_texts_left(spark, docs):
    item, other = prose(500, 40), prose(501, 17)
    rows = [(1, f"{prose(7, 90)} {item.upper()} {prose(8, 50)}"), (2, other), (3, prose(9, 400)), (4, None), (5, "a b"),
            (6, " ".join(item.split()[:20])), (7, item + " " + other)]
    bench = spark.createDataFrame([(10, item), (11, other), (12, None), (13, "too short")], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 10), (2, 11), (7, 10), (7, 11)}
    assert next(r for r in found if r["doc_id"] == 1)["first_word"] == 90


def test_edited_leaks_equal_brute_force(spark):
    """Every window of an item's size, with the item edited in all places and cut off by the text's ends."""
    items = {k: prose(700 + k, 12 + k) for k in range(48)} | {90: "so it goes on and " * 9}
    rows = []
    for k, item in items.items():
        split = item.split()
        for place in range(0, len(split), 3):
            changed = " ".join([*split[:place], "changed", *split[place + 1:]])
            rows.append((len(rows), f"{prose(k, 30)} {changed} {prose(k + 1, 9)}"))
        rows += [(len(rows), " ".join(split[len(split) // 8:]) + " " + prose(k, 40)),
                 (len(rows) + 1, prose(k, 40) + " " + " ".join(split[:-(len(split) // 7)]))]
    expected = {}
    grams = {k: [tuple(words(t)[i:i + 5]) for i in range(len(words(t)) - 4)] for k, t in items.items()}
    for doc, text in rows:
        own = [tuple(words(text)[i:i + 5]) for i in range(len(words(text)) - 4)]
        for k, item in grams.items():
            if len(set(own) & set(item)) < len(set(item)) / 3:
                continue
            for start in range(1 - len(item), len(own)):
                window, whole = Counter(own[max(start, 0):start + len(item)]), Counter(item)
                alike = (window & whole).total() / (window | whole).total()
                if alike >= 0.8 and alike > expected.get((doc, k), (0, 0))[0]:
                    expected[doc, k] = alike, max(start, 0)
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert len(expected) > 200
    assert {(r["doc_id"], r["item_id"]): (r["similarity"], r["first_word"]) for r in found} == expected


def test_repeated_passages_keep_their_first_place(spark):
    shared = prose(600, 63)
    rows = [(1, f"Alone here. {shared} Ends one.", 5), (2, f"Other start. {shared} Ends two.", 5), (3, shared, 5), (4, None, 5),
            (5, "", 5), (6, "Other start. Fine.", 5)]
    found = {r["doc_id"]: r for r in passages.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string, span int")).collect()}
    assert found[1]["text"] == rows[0][1] and found[1]["removed_sentences"] == 0 and found[1]["span"] == 5
    assert found[2]["text"].startswith("Other start.") and len(found[2]["text"].split()) < 15
    assert found[3]["text"] == "" and found[4]["text"] is None and found[5]["text"] == "" and found[6]["text"] == rows[5][1]
    for text in TEXTS:
        data = (text or "").encode()
        assert b"".join(passages.sentences(data)) == data


def test_very_common_spans_give_the_same_texts(spark, monkeypatch):
    """Every text holds one common passage; some share others.  Helper columns may clash with the table's."""
    common, others = prose(900, 60), [prose(901 + k, 40) for k in range(9)]
    rows = [(k, f"{prose(k, 30)} {common} {others[k % 9] if k % 2 else ''}", k, k) for k in range(200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, _spans int, _doc int").repartition(4)
    whole = {tuple(r) for r in passages.remove_repeats(texts).collect()}
    monkeypatch.setattr(passages, "_SAMPLED", 1)
    monkeypatch.setattr(passages, "_FEW", 50)
    assert {tuple(r) for r in passages.remove_repeats(texts).collect()} == whole
    assert sum(" ".join(common.split()[10:50]) in r[1] for r in whole) == 1 and len(whole) == 200


def test_repeats_within_unpunctuated_text_go(spark):
    """Passages of 51 words with few or no marks, set into the middle of other sentences."""
    plain = [re.sub(r"[^\w\s]", "", prose(800 + k, 400)).split() for k in range(80)]
    rows = []
    for k, split in enumerate(plain):
        passage = split[:51]
        for place in ([], [25], [14, 36], [15, 34])[k % 4]:
            passage[place] += ".,"[k // 4 % 2]
        for n, (before, after) in enumerate([(60, 150), (150 + k, 300)]):
            rows.append((2 * k + n, " ".join([*split[before:before + 9 + 40 * n], *passage, *split[after:after + 30]])))
    found = {r["doc_id"]: r["text"] for r in passages.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for first, text in rows[::2]:
        assert found[first] == text
        runs = {tuple(text.split()[k:k + 51]) for k in range(len(text.split()) - 50)}
        other = found[first + 1].split()
        assert not any(tuple(other[k:k + 51]) in runs for k in range(len(other) - 50))


def test_fingerprints(docs):
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(docs).collect()}
    order = sorted(found, reverse=True)
    for place, k in enumerate(order):
        text, after = TEXTS[k // 3] or "", TEXTS[order[(place + 1) % len(order)] // 3] or ""
        half = len(text) // 2
        changed = text[:len(text) - half] + after[:half]
        assert found[k]["n_chars"] == len(text)
        assert found[k]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        assert 0 <= found[k]["near_edited"] <= 1 and 0 <= found[k]["near_next"] <= 1
    assert found[27]["fingerprint"] == found[30]["fingerprint"] and found[30]["near_next"] == 1
    assert found[18]["near_edited"] > 0.9      # its first half and a few words more
    halves = [found[k]["near_edited"] for k in order[1:30]]
    assert 0.2 < sum(halves) / len(halves) < 0.8 and found[21]["near_next"] == 0


def test_unigram_scores_and_class_model(docs):
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    learned = Counter(w for k, t in enumerate(TEXTS) if 3 * k % 2 == 0 for w in [*words(t), "\n"])
    total, distinct = learned.total(), len(learned)
    for k, text in enumerate(TEXTS):
        row, tokens = rows[3 * k], [*words(text), "\n"]
        base = sum(math.log10((learned[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert row["base_score"] == pytest.approx(base)
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), sum(w in learned for w in tokens))
        assert row["train_tokens"] == total and row["score"] < 0


def test_class_scores_equal_a_plain_recomputation(docs, monkeypatch):
    """Every word has one class, and class steps and words in their class are counted over all training texts."""
    import numpy as np

    monkeypatch.setattr(language_model, "_SEED_WORDS", 20)
    learned = docs.where("doc_id % 2 = 0").select("text")
    tokens = [words(t) for t in TEXTS]
    counts = Counter(w for t in tokens[::2] for w in t)
    keys = {w: language_model.word_keys([w.encode()])[0][0] for w in {w for t in tokens for w in t}}
    top = sorted(counts, key=lambda w: (-counts[w], keys[w]))[:20]
    classes, _ = language_model.learn_classes(learned, np.array([keys[w] for w in top], np.uint64))
    of = {w: int(classes.of(np.array([k], np.uint64))[0]) for w, k in keys.items()}
    own = [w for w in counts if classes.table[int(keys[w]) >> 40]]
    assert set(own) == {w for w in counts if counts[w] >= 5} | set(top)

    steps, size = Counter(), Counter()
    for text in tokens[::2]:
        row = [0, *(of[w] for w in text), 0]
        steps.update(zip(row[:-1], row[1:], strict=True))
        size.update(row[1:])
    distinct = Counter(of[w] for w in counts)
    left = Counter()
    for (before, _), n in steps.items():
        left[before] += n
    rows = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    for k, text in enumerate(tokens):
        row = [0, *(of[w] for w in text), 0]
        score = sum(math.log10((steps[pair] + 0.5) / (left[pair[0]] + 24)) for pair in zip(row[:-1], row[1:], strict=True))
        score += sum(math.log10((counts[w] + 1) / (size[of[w]] + distinct[of[w]] + 1)) for w in text)
        assert rows[3 * k] == pytest.approx(score)


def test_token_counts_equal_the_unigram_tokenizer(docs):
    import os

    from tokenizers import Tokenizer, models, pre_tokenizers

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a SentencePiece model")
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = {p: round(s / 3000) for p, s in pieces.items()}     # many ties
    vocab = [("<unk>", 0.0), *((f"<0x{b:02X}>", 0.0) for b in range(256)), *((p, float(s)) for p, s in pieces.items())]
    tokenizer = Tokenizer(models.Unigram(vocab, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, pieces).collect()}
    assert found == {3 * k: len(tokenizer.encode(t or "").ids) for k, t in enumerate(TEXTS)}


def test_toxicity_finds_new_and_hidden_insults():
    """Made-up labelled texts; the insults are common ones."""
    draw = random.Random(3)
    texts = [f"{prose(k, 60)} you" for k in range(300)]
    toxic = [k % 5 == 0 for k in range(300)]
    for k in range(0, 300, 5):
        texts[k] += f" {draw.choice(['idiot', 'stupid', 'moron', 'worthless'])} "
    model = toxicity.fit(texts, list(map(int, toxic)))
    fresh = [prose(k, 60) for k in range(1000, 1060)]
    assert sum(model.score(t) >= 0.3 for t in fresh) <= 1
    for hidden in ("idiot", "id-iot", "i d i o t", "idxiot", "STUPID!", "moroon"):
        assert sum(model.score(f"{t} {hidden} {t}") >= 0.3 for t in fresh) >= 55, hidden
    assert model.score(None) == model.score("") < 0.3


def test_empty_tables(docs, spark):
    none = docs.where("false")
    bench = spark.createDataFrame([(1, prose(1, 20))], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert jaccard.jaccard_components(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert decontaminate.find_leaks(none, bench).count() == 0
    assert decontaminate.find_leaks(docs, bench.where("false")).count() == 0
    assert passages.remove_repeats(none).count() == 0
    assert fingerprints.fingerprint_edits(none).count() == 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0
    assert language_model.score_texts(docs, F.lit(False)).count() == len(TEXTS)
    assert toxicity.score_toxicity(docs, toxicity.learn(none, labels)).count() == len(TEXTS)


def test_texts_without_an_identifier(spark):
    text = prose(5, 60)
    rows = spark.createDataFrame([(1, text), (2, text), (None, text), (None, None)], "doc_id long, text string")
    cut = passages.remove_repeats(rows).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in cut) == [(0, ""), (0, text), (1, text), (2, "")]
    assert jaccard.jaccard_components(rows).count() == 4
    assert mixing.mix_sources(rows.withColumn("source", F.lit("s"))).count() == 4
