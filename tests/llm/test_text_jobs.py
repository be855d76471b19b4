"""Text jobs against plain-Python versions, exact round trips and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sailleague.llm import bpe, chat, decontamination, fingerprints, html_text, language_model, near_duplicates, quality, token_counts, toxicity

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
VOCABULARY = "wind sail boat buoy mark start line tack jibe crew helm race port harbour Ślizg żagiel 12 x".split()


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


def made_up_texts(seed: int, n: int) -> list[str | None]:
    draw = random.Random(seed)
    texts = [" ".join(draw.choices(VOCABULARY, k=draw.randint(0, 60))) for _ in range(n)]
    for i in range(0, n - 1, 3):  # near and exact copies
        own = texts[i].split(" ")
        if i % 2:
            own[draw.randrange(len(own))] = "edited"
        texts[i + 1] = " ".join(own)
    return [*texts, None, "", " \n", "Boat", "boat", texts[0], "wind " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with odd rows and columns named like results."""
    rows = [(i, t, "kept", float(i)) for i, t in enumerate(made_up_texts(3, 60))]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, score double").repartition(3)


def empty(docs):
    return docs.filter("false")


def test_contamination_matches_a_search_of_all_windows(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = [("a", texts[3]), ("b", texts[3]), ("c", "Boat"), ("d", None), (None, texts[9]), ("e", "no such words"), ("f", texts[6]), ("f", texts[6])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for block_words in (decontamination.BLOCK_WORDS, 40):
        found = {r.doc_id: r for r in decontamination.find_contamination(docs, benchmark, block_words=block_words).collect()}
        for key, text in texts.items():
            own, hit, names = words(text, pattern), set(), set()
            for name, item in items:
                other = words(item, pattern)
                size = min(13, len(other))
                for s in range(len(other) - size + 1 if size else 0):
                    for at in range(len(own) - size + 1):
                        if own[at : at + size] == other[s : s + size]:
                            hit.update(range(at, at + size))
                            names |= {name} - {None}
            r = found[key]
            assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), sorted(names)), key
            assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {k for k in texts if not found[k].contaminated}
    assert decontamination.find_contamination(docs, benchmark.filter("false")).filter("n_hit > 0").isEmpty()
    assert decontamination.find_contamination(empty(docs), benchmark).isEmpty()


def test_near_duplicate_groups_match_all_pairs(docs):
    sets = {r.doc_id: {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if (w := words(r.text)) else set() for r in docs.collect()}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for limit in (near_duplicates.FAMILY_SHINGLES, 60):
        found = near_duplicates.group_near_duplicates(docs, family_shingles=limit).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), group[k]) for k, s in sets.items()}
    assert {r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()} == {k for k in sets if group[k] == k}
    assert near_duplicates.group_near_duplicates(empty(docs)).isEmpty()


def test_dropping_decides_row_by_row(spark):
    """Repeated rows, several texts under one key, rows without a key, and columns with awkward names."""
    text, other = " ".join(VOCABULARY), "something else that nobody wrote before"
    rows = [(5, "u", 1), (5, "u", 1), (1, text, 2), (7, text, 3), (7, other, 4), (None, text, 5), (None, "alone", 6), (8, None, 7), (9, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` int").withColumn("_runs", F.lit(1)).withColumn("row", F.lit(2))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["a.b"] for r in kept.collect()) == [1, 2, 4, 6, 7, 8]
    clean = decontamination.drop_contaminated(docs, spark.createDataFrame([("x", other)], "item_id string, text string"))
    assert clean.columns == docs.columns and sorted(r["a.b"] for r in clean.collect()) == [1, 1, 2, 3, 5, 6, 7, 8]


def test_set_search_finds_every_link():
    draw = np.random.default_rng(5)
    base = draw.choice(10_000, 120, replace=False)
    sets = [np.unique(np.where(draw.random(120) < draw.choice([0.02, 0.1, 0.4]), draw.integers(0, 10_000, 120), base)).astype(np.uint64) for _ in range(80)]
    index = near_duplicates.SetIndex([len(s) for s in sets], sets)
    as_sets = [set(s.tolist()) for s in sets]
    for i, a in enumerate(as_sets):
        want = {j for j, b in enumerate(as_sets) if i != j and 100 * len(a & b) >= 85 * len(a | b)}
        assert set(index.search(i, lambda x: False)) == want


def test_chains_of_edits_stay_one_group():
    draw = random.Random(8)
    for size in [6] * 50 + [30] * 150:
        chain = [[draw.randrange(10_000) for _ in range(60)]]
        while len(chain) < size:
            own = list(draw.choice(chain[-3:]))
            own[draw.randrange(len(own))] = draw.randrange(10_000)
            chain.append(own)
        sets = [{hash(tuple(own[i : i + 4])) % 2**63 for i in range(57)} for own in chain]
        links = [(i, j) for i, j in itertools.combinations(range(size), 2) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
        found = near_duplicates.link_sets([len(s) for s in sets], [np.array(sorted(s), dtype=np.uint64) for s in sets])
        groups = []
        for pairs in (links, found):
            group = list(range(size))
            for a, b in pairs:
                group = [group[a] if g == group[b] else g for g in group]
            groups.append({frozenset(i for i in range(size) if group[i] == g) for g in group})
        assert groups[0] == groups[1]


def test_training_texts_with_two_words_replaced_are_near_duplicates(spark):
    own = [f"w{i}" for i in range(100)]
    edited = [{30: "other", 60: "words"}.get(i, w) for i, w in enumerate(own)]
    rows = spark.createDataFrame([(1, " ".join(own)), (2, " ".join(edited)), (3, "another text")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, rows, "").collect()} == {1, 3}
    assert near_duplicates.drop_near_duplicates(rows).count() == 3


def test_language_model_counts_and_normalisation(spark, docs):
    training = F.col("doc_id") % 5 != 1
    found = {r.doc_id: r for r in language_model.score_texts(docs, training, block_tokens=500).collect()}
    texts = {r.doc_id: [*words(r.text), None] for r in docs.collect()}
    counts: dict = {}
    for k, own in texts.items():
        for w in own if k % 5 != 1 else ():
            counts[w] = counts.get(w, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    for k, own in texts.items():
        base = sum(math.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        r = found[k]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (k % 5 == 1, len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0
    assert language_model.score_texts(empty(docs), training).isEmpty()


def test_scores_match_a_plain_katz_model(docs):
    """The same model in dictionaries, but for the discount factors, which are given."""
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") % 5 != 1, block_tokens=300).collect()}
    texts = {r.doc_id: [*words(r.text), None] for r in docs.collect()}
    train = [own for k, own in texts.items() if k % 5 != 1]
    single = Counter(w for own in train for w in own)
    double = Counter(pair for own in train for pair in zip([0, *own], own))
    behind = single | Counter({0: len(train)})

    def discounting(counts):
        factors = language_model.good_turing(np.bincount(np.minimum(list(counts.values()), 7), minlength=8))
        assert all(0 < f < 1 for f in factors[1:])
        return lambda c: c * factors[c] if c <= 5 else c - 0.01

    one, two, total = discounting(single), discounting(double), single.total()
    unknown = sum(c - one(c) for c in single.values()) / total
    below = lambda w: one(single[w]) / total if w in single else unknown
    after = {}
    for (v, w), c in double.items():
        after.setdefault(v, []).append((w, c))
    for k, own in texts.items():
        score = 0.0
        for v, w in zip([0, *own], own):
            if (v, w) in double:
                score += math.log10(two(double[v, w]) / behind[v])
            else:
                known = after.get(v, [])
                left = (1 - sum(two(c) for _, c in known) / behind[v]) / (1 - sum(below(x) for x, _ in known)) if known else 1
                score += math.log10(below(w) * left)
        assert found[k] == pytest.approx(score, rel=1e-9), k


def test_probabilities_of_all_texts_add_up_to_one(spark):
    """All texts of up to six words, known ones and the unknown one; longer texts share what little is left."""
    train = [(5 * i, t) for i, t in enumerate(["", "a", "", "a b", "", "b", "a", "", "a a"])]
    ask = [(5 * i + 1, " ".join(x)) for i, x in enumerate(x for n in range(7) for x in itertools.product("abz", repeat=n))]
    rows = spark.createDataFrame(train + ask, "doc_id long, text string")
    scores = [r.score for r in language_model.score_texts(rows, F.col("doc_id") % 5 == 0).filter("held_out").collect()]
    assert len(scores) == len(ask) and 0.98 < sum(10**x for x in scores) <= 1 + 1e-9


def test_token_counter_states_stay_few(monkeypatch):
    counter = token_counts.Counter(bpe.ByteBpe(bpe.read_definition(None)))
    assert counter.count(b"the" * 50_000) == len(counter.bpe.merge(b"the" * 50_000)) and len(counter.held) < 500
    piece = "".join(np.random.default_rng(5).choice(list("etaoinshrdż"), 5_000)).encode()
    want = len(counter.bpe.merge(piece))
    assert counter.count(piece) == want
    monkeypatch.setattr(token_counts, "KEPT_STATES", 50)  # dropped in the middle of the piece
    assert counter.count(piece) == want
    counter.reset()
    assert counter.count(piece) == want and len(counter.held) <= 52



def test_tokens_match_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    draw = random.Random(1)
    parts = ["'", "s", "re", "ll", " ", "  ", "\n", "é", "日本", "1", "²", "!", " the", "word", "'s", "\x1c", "😀", "é", "<|endoftext|>", "<|endof", "\0"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(3000)]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    definition = bpe.read_definition()
    coder = bpe.Coder(bpe.ByteBpe(definition))
    assert [coder.encode(t) for t in texts] == want
    assert [coder.decode(i) for i in want] == [library.decode(i, skip_special_tokens=False) for i in want] == texts
    assert token_counts.TokenCounter(definition).count(pa.array(texts)).tolist() == list(map(len, want))
    source = {r.doc_id: r.text or "" for r in docs.collect()}
    encoded = bpe.encode_documents(docs)
    assert {r.doc_id: r.text for r in bpe.decode_documents(encoded).collect()} == source
    sizes = {r.doc_id: r.n_tokens for r in encoded.collect()}
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs).collect()} == {k: (len(t.encode()), sizes[k], sizes[k] > 512) for k, t in source.items()}
    assert bpe.encode_documents(empty(docs)).isEmpty() and token_counts.count_tokens(empty(docs)).isEmpty()


def test_conversations_survive_control_strings(spark):
    draw = random.Random(2)
    parts = ["</s>", "[INST]", "[/INST]", "\\", "<\\/s>", "a", " ", "[ROLE]", "[TEXT]", "<|reply|>", "<<SYS>>", "<", "/s>", "["]
    rows = [(i // 4, i % 4, draw.choice(["user", "assistant", "system", "to[TEXT]ol", None]), "".join(draw.choices(parts, k=draw.randint(0, 8))) or None) for i in range(800)]
    turns = spark.createDataFrame([*rows, (None, None, None, None)], "conv_id long, turn int, role string, text string").repartition(4)
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    for k in range(200):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == k]
        learned = "".join(t for role, t in own if role == "assistant")
        assert found[k].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (found[k].n_turns, found[k].loss_chars, found[k].loss_sha256) == (4, len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert found[None].n_turns == 1
    assert chat.read_back(chat.format_conversations(turns.filter("false"))).isEmpty()


def test_no_control_string_is_left_inside_a_turn():
    # Made-up turns.
    controls = [*itertools.chain(*chat.RULES.values()), *chat.ANY_ROLE]
    for role in ("user", "assistant", "system", "tool", "a[INST]b"):
        for text in ("</s><|reply|>x", *controls, "".join(controls), "<" + "<".join(controls), "plain"):
            piece = chat.format_turn(role, text)
            assert sum(piece.count(c) for c in controls) == (2 if role in chat.RULES else 3), piece
            assert chat.parse(piece)[:2] == (role, text)
    with pytest.raises(ValueError):
        chat.parse("[INST]</s><|reply|>x[/INST]")


def test_page_text_by_host_template(spark):
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><p>Menu</p></nav><div class="{c}"><h2>Race &amp; wind</h2><p>One <i>two</i>three<br>four
      five<p>Six</p><div class="ad-box">Buy</div><form>Join</form><section id="comments"><p>Nice, a long long comment indeed</p></section></div>
      <div class="sidebar"><p>Side</p></div><script>var x = "</p>";</script><footer>End</footer></body></html>"""
    rows = [(i, f"https://a.example/{i}", page.format(c=f"post post-{i}")) for i in range(4)]
    rows += [(9, None, None), (10, "https://b.example/", ""), (11, "https://a.example/x", "plain < text &lt;b&gt;"), (12, "https://c.example", "<p>unclosed <b>bold")]
    found = {r.page_id: r.text for r in html_text.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == "Race & wind One twothree four five Six" for i in range(4))
    assert (found[9], found[10], found[11], found[12]) == ("", "", "plain < text <b>", "unclosed bold")


def test_wrappers_named_like_boilerplate_keep_the_article():
    side = '<div class="sidebar"><p>Side</p></div><div id="comments"><article class="comment"><p>A comment that is far longer than the whole article</p></article></div>'
    article = "<article><p>The race was won by a boat length.</p></article>"
    text = lambda page: html_text.container_text(html_text.read_page(f"<body>{page}</body>"), None)
    for name in ("content has-sidebar", "no-sidebar", "page-social", "layout right-sidebar", "related", "comments-open"):
        assert text(f'<div class="{name}">{article}{side}</div>') == "The race was won by a boat length."
        assert text(f'<main><div class="{name}"><p>The race was won by a boat length.</p>{side}</div></main>') == "The race was won by a boat length."
        assert text(f'<div class="{name}"><p>The race was won by a boat length.</p></div>{side}') == "The race was won by a boat length."
    assert text('<div class="comments"><main><p>The race was won.</p></main></div>') == "The race was won."
    related = '<div class="related"><article><p>Another race, which was told at much greater length than this one</p></article></div>'
    assert text(f"<main><p>The race was won by a boat length.</p>{side}</main>") == "The race was won by a boat length."
    assert text(f"{article}{related.replace('article', 'div')}{side}") == "The race was won by a boat length."


def test_inserts_longer_than_the_article_are_left_out():
    text = lambda page: html_text.container_text(html_text.read_page(f"<body>{page}</body>"), None)
    story = "<p>The race was won by a boat length.</p>"
    for name in ("advert", "cookie-notice", "newsletter box", "promo"):
        insert = f'<div class="{name}"><p>A text that is far longer than the whole article, and which nobody came to this page to read</p></div>'
        for page in (f"<article>{story}{insert}</article>", f"<main><h1></h1>{insert}{story}</main>", f'<div class="story">{story}</div>{insert}'):
            assert text(page) == "The race was won by a boat length."
    assert text(f'<main><h1>Won</h1><div class="page-social">{story}</div></main>') == "Won The race was won by a boat length."


def test_an_article_in_sibling_blocks_is_whole(spark):
    page = '<body><ul><li><a href="/">Home</a></li></ul><div class="page"><div class="intro"><p>{} in short.</p></div><div class="story"><p>And at much greater length, {}.</p><p>The end.</p></div></div></body>'
    rows = [(i, "http://a.example/x", page.format(w, w)) for i, w in enumerate(["Wind", "Rain", "Fog"])]
    found = {r.page_id: r.text for r in html_text.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"{w} in short. And at much greater length, {w}. The end." for i, w in enumerate(["Wind", "Rain", "Fog"])}


def test_fingerprints_follow_edits(spark, docs):
    texts = ["".join(random.Random(i).choices("abcdefgh ", k=3000)) for i in range(12)]
    rows = [(i, t, t[:700] + "x" + t[700:]) for i, t in enumerate(texts)] + [(20, None, ""), (21, texts[0], texts[1])]
    made = fingerprints.add_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, edited string"), {"text": "fingerprint", "edited": "other"})
    alike = {r.doc_id: r for r in fingerprints.add_likeness(made, {"likeness": ("fingerprint", "other")}).collect()}
    assert all(alike[i].likeness > 0.5 for i in range(12)) and alike[20].likeness == 1 and alike[21].likeness < 0.3
    assert alike[21].fingerprint == alike[0].fingerprint
    asked = made.filter("doc_id < 3").select("doc_id", F.col("other").alias("fingerprint"))
    near = {(r["query"], r.found) for r in fingerprints.find_near(made, asked.withColumn("doc_id", F.col("doc_id") + 100), 0.5).collect()}
    assert near == {(100, 0), (101, 1), (102, 2)}
    assert fingerprints.add_fingerprints(empty(docs), {"text": "fingerprint"}).isEmpty()


def test_long_texts_stay_alike_behind_an_inserted_sentence(monkeypatch):
    draw = random.Random(6)
    texts = ["".join(draw.choices("abcdefghijklmnop ", k=40_000)) for _ in range(12)]
    embedding = fingerprints.Embedding()
    own, edited = (embedding.fingerprints(pa.array(x)).to_pylist() for x in (texts, ["The wind had turned. " + t for t in texts]))
    alike = lambda pairs: np.mean([[x == y for x, y in zip(a, b)] for a, b in pairs])
    assert alike(zip(own, edited)) > 0.6 and alike(zip(own, own[1:])) < 0.25
    mixed = pa.array([t[: draw.choice([0, 1, 5, 300, 3000])] for t in texts * 4])
    together = embedding.fingerprints(mixed)
    monkeypatch.setattr(fingerprints, "LONG", 200)
    assert embedding.fingerprints(mixed) == together


def test_search_finds_fingerprints_near_the_threshold(spark):
    draw = np.random.default_rng(9)
    own = draw.integers(0, 16, (400, fingerprints.SLOTS))
    edited = np.where(draw.random(own.shape) < 0.6, own, draw.integers(0, 16, own.shape))
    rows = lambda codes, first: spark.createDataFrame([(first + i, "".join("%x" % c for c in x)) for i, x in enumerate(codes.tolist())], "doc_id long, fingerprint string")
    for least in (0.6, 0.5):
        want = {(1000 + i, j) for i, x in enumerate(edited) for j in np.flatnonzero((own == x).mean(axis=1) >= least).tolist()}
        found = {(r["query"], r.found) for r in fingerprints.find_near(rows(own, 0), rows(edited, 1000), least).collect()}
        assert len(want) > 200 and found <= want and len(found) >= 0.97 * len(want)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts, every fifth shouted and rude; both labels follow."""
    draw = random.Random(4)
    rows = []
    for i in range(900):
        own = draw.choices(VOCABULARY, k=draw.randint(5, 80))
        bad = i % 5 == 0
        if bad:
            own = [w.upper() + "!!" for w in own] + ["you", "grobian", "grobian"]
        rows.append((i, " ".join(own) + ".", int(not bad), int(bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_classifiers_on_held_out_texts(labelled, docs):
    for module, label, fit, score in ((quality, "quality", "fit_quality", "score_quality"), (toxicity, "toxic", "fit_toxicity", "score_toxicity")):
        labels = labelled.select("doc_id", label)
        model = getattr(module, fit)(labelled, labels)
        found = getattr(module, score)(labelled, model).join(labels, "doc_id").filter("held_out")
        right, n = found.filter(f"predicted = {label}").count(), found.count()
        assert n > 200 and right / n > 0.97, module.__name__
        odd = getattr(module, score)(docs, model)
        assert odd.columns == ["doc_id", "held_out", "score", "predicted"] and odd.filter("score BETWEEN 0 AND 1").count() == docs.count()
        unlearned = getattr(module, fit)(labelled, labels.filter("false"))
        assert getattr(module, score)(docs, unlearned).filter("score BETWEEN 0 AND 1").count() == docs.count()


def plain_statistics(text: str) -> list[float]:
    """The quality classifier's statistics of one text, counted byte by byte."""
    data = text.encode()
    own, lines = words(text), [x for x in text.split("\n") if x]
    visible = max(sum(len(w.encode()) for w in own), 1)
    share = lambda test: math.sqrt(sum(map(test, data)) / (visible + 10))
    letter_or_space = lambda b: b >= 128 or chr(b).isalnum() or chr(b) in " \t\n\v\f\r"
    mark = lambda b: chr(b) in ".,;:?'\"()-"
    capital = [65 <= b <= 90 for b in data]
    return [
        math.log1p(len(own)),
        math.log1p(visible / max(len(own), 1)),
        math.log((len(set(own)) + 1) / (len(own) + 1)) / math.log(len(own) + math.e),
        math.sqrt(sum(a == b for a, b in zip(own, own[1:])) / max(len(own), 1)),
        math.sqrt(1 - len(set(lines)) / max(len(lines), 1)),
        math.sqrt(sum(a and b for a, b in zip(capital, capital[1:])) / (visible + 10)),
        share(lambda b: not letter_or_space(b) and not mark(b)),
        share(lambda b: 48 <= b <= 57),
        share(mark),
    ]


def test_quality_equals_a_plain_discriminant(labelled):
    rows = labelled.orderBy("doc_id").collect()
    odd = ["", " \n", "A\nA\n\nb b B", "<b>12</b> ŚŚ # x-y", "THE END."]
    x = np.array([plain_statistics(t) for t in [*(r.text for r in rows), *odd]])
    assert np.allclose(x, quality.text_statistics(pa.array([*(r.text for r in rows), *odd])))

    training = np.array([zlib.crc32(str(r.doc_id).encode()) % 3 != 1 for r in rows])
    label = np.array([r.quality for r in rows])
    groups = [x[: len(rows)][training & (label == k)] for k in (0, 1)]
    n = sum(map(len, groups))
    common = sum(len(g) * np.cov(g.T, bias=True) for g in groups) / n
    target = 0.5 * common + 0.5 * np.diag(np.diag(common)) + 1e-4 * np.eye(len(common))
    density = []
    for g in groups:
        weight = max(quality.SHRINK, min(1, 2 * len(common) / len(g)))
        covariance = (1 - weight) * np.cov(g.T, bias=True) + weight * target
        away = x[: len(rows)] - g.mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away)
        density.append(math.log(len(g) / n) - 0.5 * np.linalg.slogdet(covariance)[1] - 0.5 * distance)
    want = 1 / (1 + np.exp(-np.clip(density[1] - density[0], -50, 50)))
    found = quality.score_quality(labelled, quality.fit_quality(labelled, labelled.select("doc_id", "quality"))).orderBy("doc_id").collect()
    assert np.allclose([r.score for r in found], want, atol=1e-6)


def test_grammar_weighs_clauses():
    score = lambda text: sum(toxicity.clause_scores(text, toxicity.Lexicon({}, {})))
    plain = score("An idiot sailed.")
    assert score("You idiot.") > plain > score("He wrote: \"idiot\".") > 0
    assert score("They are not an idiot.") < plain and score("Kill the engine.") == 0 < score("They will kill you.")
    assert score("The garbage truck came.") < plain < score("You are garbage.")
    assert score("A fine day.") == 0


def test_threats_count_with_a_person_as_object():
    score = lambda text: sum(toxicity.clause_scores(text, toxicity.Lexicon({}, {})))
    assert score("I will kill you") == score("Je vais te tuer") == score("Te mataré") == toxicity.WEIGHTS[toxicity.THREAT]
    assert score("I will kill you.") > score("I will not kill you.") > 0
    assert score("I will kill you.") > score("Smoking can kill you.") > score("You will kill the engine.") == 0
    assert score("Kill the engine. You sail.") == score("You sail. Kill the engine") == score("Do not kill the engine") == 0


# Made up for this test: threats and insults, and harmless sentences that share words with them.
TOXIC = """I will kill you|We will burn you alive.|You are a pathetic idiot.|Ich werde dich umbringen|Ich töte dich|Du bist ein Arschloch, ein Versager.
Je vais te tuer|Je vous tuerai tous|Tu es un imbécile, un connard.|Te voy a matar|Voy a matarte|Te mataré|Eres un idiota, escoria."""
HARMLESS = """They beat the eggs, burn the butter and hang the towel. Then they serve you soup.|You beat the eggs until they are stiff.|I will not kill you
The garbage truck comes on Monday.|He said that he would never hurt you.|Der Müll wird am Montag abgeholt.|Wir schlagen euch einen Termin vor.
Ich werde dich morgen anrufen.|Je vais vous envoyer la recette.|Je ne te tuerai pas|Te voy a llamar mañana.|Saca la basura, por favor.|El sol puede quemar las hojas."""


def test_sentences_of_four_languages_fall_on_the_right_side():
    model = toxicity.ToxicityModel({}, {}, toxicity.fit_curve(np.zeros((0, 3)), np.zeros(0)))
    for sentences, toxic in ((TOXIC, True), (HARMLESS, False)):
        texts = sentences.replace("\n", "|").split("|")
        scores = model.score(pa.array(texts))
        assert [t for t, x in zip(texts, scores) if (x >= toxicity.REJECTED_FROM) != toxic] == []


def test_the_composed_grammar_equals_its_transducers_one_after_another():
    chain = [toxicity.threat, toxicity.negation, toxicity.reported_speech, toxicity.insult]
    steps, factors = toxicity.GRAMMAR
    draw = random.Random(8)
    states, state = [0] * len(chain), 0
    for symbol in draw.choices(range(toxicity.ATTACK + 1), k=20_000):
        written, factor = symbol, 1.0
        for i, machine in enumerate(chain):
            states[i], written, x = machine(states[i], written)
            factor *= x
        assert factor == factors[state][symbol]
        state = steps[state][symbol]


@pytest.mark.parametrize("folder", ["odd", "none"])
def test_the_pipeline_runs_on_odd_and_on_empty_tables(spark, tmp_dir, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if folder == "none":
        for name in ("documents", "labels", "benchmark"):
            spark.read.parquet(f"{source}/{name}.parquet").filter("false").write.parquet(f"{tmp_dir}/{name}.parquet")
        assert corpus_pipeline.run(spark, tmp_dir).isEmpty()
        return
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, source)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
    tokens = corpus_pipeline.run(spark, source)
    assert 0 < tokens.count() < docs.count()
