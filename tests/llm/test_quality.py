"""Quality rules, perplexity, language identification, chat repair and the pipeline."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import pytest

import corpus_pipeline
from darkstore.llm import chat_repair as chat
from darkstore.llm import language_id, perplexity, quality_rules
from darkstore.llm.corpus import read_text_table
from tests.conftest import table_folder
from tests.llm.texts import documents, odd_texts, prose, words_of


def test_quality_rules_count_like_plain_code(spark):
    rng = random.Random(8)
    texts = [t for t in odd_texts() if not isinstance(t, tuple)]
    texts += ["# a $ b\n# a $ b\n \n \nc|d <e> & 100%", "one two\x0bthree", " ".join(["p q r s t u v w x"] * 3)]
    for _ in range(30):
        line = prose(rng, rng.randrange(1, 15), 3)
        texts.append("\n".join(rng.choice([line, prose(rng, 9), ""]) for _ in range(8)))
    got = {r.doc_id: r for r in quality_rules.quality_rules(documents(spark, texts)).collect()}
    for doc, text in enumerate(texts):
        words, seen, dup = words_of(text), set(), 0
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        for line in (text or "").split("\n"):
            dup += bool(words_of(line)) and line in seen
            seen.add(line)
        row = got[doc]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(repeated)), text
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.kept and row.base_failed)
    assert quality_rules.quality_rules(documents(spark, odd_texts())).count() == len(odd_texts())


def kneser_ney(trained: list[str], text: str, order: int) -> float:
    """Perplexity per byte, from the definition of the model."""
    pad = lambda t: b"\n" * (order - 1) + t.encode()
    levels = {order: Counter(pad(t)[i:i + order] for t in trained for i in range(len(t.encode())))}
    for n in range(order - 1, 0, -1):
        levels[n] = Counter(g[1:] for g in levels[n + 1])
    off = {}
    for n, counts in levels.items():
        c = Counter(counts.values())
        y = c[1] / (c[1] + 2 * c[2]) if c[1] else 0
        off[n] = [0, *(max(0.05, i + 1 - (i + 2) * y * c[i + 2] / c[i + 1]) for i in range(3))] if all(
            c[i] for i in range(1, 5)) else [0, 0.5, 0.75, 0.9]

    def p(gram: bytes) -> float:
        if not gram:
            return 1 / 256
        n, counts = len(gram), levels[len(gram)]
        after = [v for g, v in counts.items() if g[:-1] == gram[:-1]]
        if not after:
            return p(gram[1:])
        taken = lambda v: off[n][min(v, 3)]
        return (counts[gram] - taken(counts[gram]) + sum(map(taken, after)) * p(gram[1:])) / sum(after)

    data = pad(text)
    bits = [-math.log2(p(data[i:i + order])) for i in range(len(text.encode()))]
    return 2 ** (sum(bits) / len(bits))


@pytest.mark.parametrize("part", [4_000_000, 300])
def test_perplexity_is_the_model_s(spark, monkeypatch, part):
    monkeypatch.setattr(perplexity, "PART", part)
    rng = random.Random(1)
    trained = [prose(rng, 30, 40) for _ in range(12)] + ["é", ""]
    asked = [prose(rng, 12, 80), "###!!", "a", trained[0], "été w1 w2"]
    counts = perplexity.gram_counts(documents(spark, trained), 3)
    docs = documents(spark, asked)
    bits = perplexity.surprise(counts, perplexity.gram_counts(docs, 3), 3)
    for row in perplexity.perplexities(docs, bits, 3).collect():
        assert row.perplexity == pytest.approx(kneser_ney(trained, asked[row.doc_id], 3), rel=1e-4)


@pytest.mark.parametrize("part", [4_000_000, 60])
def test_perplexity_of_repeated_rows_and_null_ids(spark, monkeypatch, part):
    monkeypatch.setattr(perplexity, "PART", part)
    rng = random.Random(4)
    trained = [prose(rng, 30, 40) for _ in range(12)]
    rows = [(1, "w1 w2 w3 w4", "en")] * 3 + [(None, "w5 w6 w7", "en"), (None, "#8 #9 #1", "en"), (None, None, None)]
    rows += [(i, prose(rng, 30, 80), "en") for i in range(2, 9)]
    docs = documents(spark, rows)
    bits = perplexity.surprise(perplexity.gram_counts(documents(spark, trained), 3), perplexity.gram_counts(docs, 3), 3)
    got = sorted(((r.doc_id or 0, r.perplexity or 0.0) for r in perplexity.perplexities(docs, bits, 3).collect()))
    want = sorted((doc or 0, kneser_ney(trained, text, 3) if text else 0.0) for doc, text, _ in rows)
    assert [doc for doc, _ in got] == [doc for doc, _ in want]
    assert [x for _, x in got] == pytest.approx([x for _, x in want], rel=1e-4)


def test_perplexity_verdicts(spark):
    rng = random.Random(2)
    good = [(i, prose(rng, 60), ("en", "de")[i % 2]) for i in range(80)]
    docs = documents(spark, good + [(900, "#$%&" * 40, "en"), (901, "Zq!?;" * 40, None), (902, None, "en"), (903, "", "fr"), (904, "#$%", "en"), (905, "w1 w2", "en")])
    got = {r.doc_id: r.kept for r in perplexity.classify_quality(docs, docs.where("doc_id < 70").select("doc_id")).collect()}
    assert all(got[i] for i in [*range(80), 905]) and not any(got[i] for i in range(900, 905))
    odd = documents(spark, odd_texts())
    assert perplexity.classify_quality(odd, odd.limit(0)).count() == odd.count()
    assert perplexity.classify_quality(odd.limit(0), odd.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark):
    found = language_id.language_id_query(spark, table_folder("sf0.01")).where("held_out")
    docs = read_text_table(spark, table_folder("sf0.01"), "documents").select("doc_id", "lang")
    rows = found.join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_languages_of_odd_texts(spark):
    docs = documents(spark, odd_texts())
    got = language_id.identify_languages(docs, {"en": b"one two three", "fr": "été à la".encode()})
    for row in got.join(docs.select("doc_id", "text"), "doc_id").collect():
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in row.text or "")) and 0 <= row.score <= 1
    assert language_id.identify_languages(docs, {}).where("lang_pred != 'und'").count() == 0
    assert language_id.keep_identified(spark, docs, "").columns == docs.columns
    assert language_id.keep_identified(spark, docs.limit(0), "").count() == 0


def test_language_of_a_long_text_is_as_clear(spark):
    rng = random.Random(12)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randrange(3, 9)))
    words = {lang: [word(letters) for _ in range(3000)] for lang, letters in (("en", "abcdefghij"), ("fr", "klmnopqrst"))}
    speak = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    by_language = language_id.compressors({lang: speak(lang, 15_000).encode() for lang in words})
    (short, lead), (long, long_lead) = (language_id.guess(speak("fr", n), by_language) for n in (5_000, 1_000_000))
    assert short == long == "fr" and long_lead > lead / 2 > language_id.LEAST_MARGIN


def least_cost(roles: list[int]) -> float:
    """Cheapest repair by trying every role for every turn."""
    best = math.inf
    for chosen in product((1, 2, 3), repeat=len(roles)):
        cost, state = 0.0, 0
        for own, role in zip(roles, chosen):
            cost, state = cost + chat.COSTS[own, state, role], role
        best = min(best, cost + chat.ENDING[state])
    return best


def test_chat_repair_is_cheapest_and_legal(spark, monkeypatch):
    rng, names = random.Random(3), [None, "system", "user", "assistant"]
    conversations = defaultdict(list)
    for conv in range(60):
        conversations[conv] = [rng.randrange(4) for _ in range(rng.randrange(1, 7))]
    # Made-up turns.
    rows = [(c, i, names[r], f"t{i}" if i else None) for c, roles in conversations.items() for i, r in enumerate(roles)]
    turns = spark.createDataFrame(rows + rows[:5] + [(None, None, None, None)], "conv_id long, turn long, role string, text string")
    whole = {r.conv_id: r for r in chat.repair_conversations(turns).collect()}
    monkeypatch.setattr(chat, "BLOCK", 2)
    blocks = defaultdict(str)
    for row in chat.repair_conversations(turns).orderBy("conv_id", "block", "part").collect():
        blocks[row.conv_id] += row.rendered
    for conv, roles in conversations.items():
        row = whole[conv]
        assert row.cost == pytest.approx(least_cost(roles))
        for text in (row.rendered, blocks[conv]):
            shown = [x[2:-2] for x in text.split("\n") if x.startswith("<|") and x != "<|end|>"]
            shown = shown[shown[:1] == ["system"]:]
            assert shown == ["user", "assistant"] * (len(shown) // 2) and text.endswith("\n<|end|>\n")
            assert all(f"t{i}\n" in text for i in range(1, len(roles)))
    assert chat.repair_conversations(turns.limit(0)).count() == 0


def test_turns_with_one_number_are_spread_and_keep_their_order(spark, monkeypatch):
    rng = random.Random(6)
    # Made-up turns without conv_id, most of them with the same number.
    rows = [(None, rng.choice([0, 0, 0, 1]), rng.choice(["user", "assistant", "x"]), f"t{rng.randrange(90)}") for _ in range(150)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole, = chat.repair_conversations(turns).collect()
    monkeypatch.setattr(chat, "BLOCK", 8)
    parts = chat.repair_conversations(turns).orderBy("block", "part").collect()
    assert len(parts) >= len(set(rows)) // 8 and {p.cost for p in parts} == {whole.cost}
    said = lambda text: [line for line in text.split("\n") if line.startswith("t")]
    assert said("".join(p.rendered for p in parts)) == said(whole.rendered)


def test_pipeline_stages_take_odd_tables(spark):
    rng = random.Random(7)
    docs = documents(spark, odd_texts() + [prose(rng, 80) for _ in range(5)])
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, table, "")
            assert after.columns == docs.columns, name
            table = spark.createDataFrame(after.collect(), docs.schema)
        assert corpus_pipeline.STAGES[-1][1](spark, table, "").count() >= (table.count() > 0)


def test_pipeline_keeps_one_of_each_text(spark):
    found = corpus_pipeline.run(spark, table_folder("sf0.001"))
    docs = read_text_table(spark, table_folder("sf0.001"), "documents")
    kept = found.select("doc_id").distinct().count()
    assert 0.8 * docs.count() < kept <= docs.select("text").distinct().count()


def test_trusted_texts_are_those_with_a_trusted_id(spark):
    docs = spark.range(1000).selectExpr("nullif(id, 7) AS doc_id", "concat('text ', id) AS text", "'x' AS part")
    trusted = spark.range(0, 2000, 7).selectExpr("id AS doc_id")
    got = perplexity.trusted_texts(docs, trusted.union(trusted)).collect()
    assert sorted(map(tuple, got)) == [(i, f"text {i}") for i in range(0, 1000, 7) if i != 7]
    assert perplexity.trusted_texts(docs, trusted.limit(0)).count() == 0
