"""Score texts for toxicity with a weighted finite-state pattern grammar.

A lexicon of English, German, French and Spanish maps words to the grammar's
symbols.  Small transducers read a clause one after another and rewrite them:

* threat looks for a violent verb with a person as its object: behind it
  ("kill you", "töte dich"), before it where the language puts it there ("te
  tuer", "dich umbringen"), or in the verb itself ("matarte").  The verbs'
  weights are held until the clause ends.  They count in full if the clause also
  has a speaker ("I will"), and in part if not ("smoking can kill you");
* negation turns insults and threats just behind a negation into denied ones;
* reported speech turns those behind a verb of saying, or between quotation
  marks, into reported ones;
* insult strengthens insults that address someone or stand beside another one,
  and weakens words for rubbish that do neither ("the garbage truck").

They are composed into one deterministic transducer whose arcs carry factors, so
a text is read once.  A clause scores its insults' and threats' weights times
those factors, and a text is judged by its clauses, not by single words.

Beside short lists of common insults, insults are learned from labelled texts:
words and word beginnings that are far more frequent in toxic texts, weighted by
log-odds.  A logistic curve over the clause scores, fitted on labelled texts that
the lexicon was not learned from, gives the score.  At most ``TRAINING_ROWS``
labelled texts (chosen by a hash of their key) are used.

Null texts count as empty ones, which hold no clause and get the lowest score.
Repeated rows are scored each by itself.  A text of any length is read as a whole.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sailleague.llm.batches import annotate_texts, keep_texts, labelled_sample, read_table, remainder, text_column, text_slices

TRAINING_ROWS = 40_000
REJECTED_FROM = 0.7
KEPT_WORDS = 300_000
STEMS = range(4, 8)  # lengths of word beginnings that can be learned

# What a word can be.  YOU and THEM are objects behind a verb, FRONTED ones on either side; VOW is a
# threatening verb that names its speaker, ATTACK one that names its object.
OTHER, INSULT, RUBBISH, ADDRESS, YOU, THEM, FRONTED, SPEAKER, NEGATION, REPORT, QUOTE, CLAUSE_END, THREAT, VOW, ATTACK = range(15)
REACH = 3  # words over which a negation, an object or an address holds

TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n\"“”«»„]")
SPANISH_VERBS = "matar golpear aplastar quemar apuñalar estrangular degollar"
WORDS = {
    INSULT: "idiot idiots moron morons stupid loser losers scum pathetic worthless disgusting clown imbecile fool vermin filth bastard bitch "
    "dummkopf trottel arschloch schwachkopf abschaum versager missgeburt "
    "idiote idiotes imbécile imbéciles crétin crétins connard connards connasse salaud salope abruti abrutis minable "
    "idiota idiotas imbécil imbéciles estúpido estúpida estúpidos escoria gilipollas cabrón perdedor",
    RUBBISH: "trash garbage müll dreck ordure ordures basura",
    ADDRESS: "your yours u he she they his her their bist seid tu toi eres sois",
    YOU: "you",
    THEM: "him them ihn",
    FRONTED: "dich euch te vous os",
    SPEAKER: "i we gonna ich wir je nous vais allons yo nosotros nosotras voy vamos",
    NEGATION: "not never no isn aren wasn weren don doesn didn won nobody nicht nie kein keine niemand ne pas jamais nunca jamás nadie",
    REPORT: "said says say wrote writes called calls claimed claims quoted reported alleged "
    "sagte sagt schrieb schreibt nannte behauptete dit écrit déclaré affirme dijo dice escribió llamó afirmó",
    QUOTE: "\" “ ” « » „",
    CLAUSE_END: ". ! ? ; : \n",
    THREAT: "kill hurt destroy crush murder beat stab shoot burn hang strangle "
    "töten töte umbringen umbringe erschießen erschieße erwürgen erwürge erstechen ersteche verprügeln verprügle "
    "tuer tue tuerai tuerons frapper frapperai écraser écraserai brûler brûlerai poignarder étrangler égorger " + SPANISH_VERBS,
    VOW: " ".join(verb + end for verb in SPANISH_VERBS.split() for end in ("é", "emos")),
    ATTACK: " ".join(verb + end for verb in SPANISH_VERBS.split() for end in ("te", "os")),
}
WEIGHTS = {INSULT: 4.0, RUBBISH: 4.0, THREAT: 12.0, VOW: 12.0, ATTACK: 12.0}

# A transducer takes a state and a symbol and gives the next state, the symbol it writes, and a factor.  All start in state 0.
Transducer = Callable[[object, int], tuple[object, int, float]]


def threat(state, symbol: int) -> tuple[object, int, float]:
    """Its state: a speaker was named, how long a verb and a fronted object still hold, and how far the clause threatens someone."""
    spoken, verb, fronted, found = state or (False, 0, 0, 0.0)
    if symbol == CLAUSE_END:
        return 0, symbol, found if spoken else 0.3 * found
    violent = symbol in (THREAT, VOW, ATTACK)
    if symbol == ATTACK or violent and fronted or verb and symbol in (YOU, FRONTED):
        found = 1.0
    elif verb and symbol == THEM:
        found = max(found, 0.7)
    spoken |= symbol in (SPEAKER, VOW)
    verb = REACH if violent else max(verb - 1, 0)
    fronted = REACH if symbol == FRONTED else max(fronted - 1, 0)
    return (spoken, verb, fronted, found), THREAT if violent else symbol, 1.0


def negation(state, symbol: int) -> tuple[object, int, float]:
    """Its state counts the words over which a negation still holds."""
    if symbol == NEGATION:
        return REACH, symbol, 1.0
    if state and symbol in (INSULT, RUBBISH, THREAT):
        return 0, OTHER, 0.2
    return 0 if symbol == CLAUSE_END else max(state - 1, 0), symbol, 1.0


def reported_speech(state, symbol: int) -> tuple[object, int, float]:
    """State 1: behind a verb of saying, up to the clause's end.  State 2: between quotation marks."""
    if symbol == QUOTE:
        return 0 if state == 2 else 2, symbol, 1.0
    if state and symbol in (INSULT, RUBBISH, THREAT):
        return state, OTHER, 0.5
    if state < 2 and symbol in (REPORT, CLAUSE_END):
        return int(symbol == REPORT), symbol, 1.0
    return state, symbol, 1.0


def insult(state, symbol: int) -> tuple[object, int, float]:
    """Its state counts the words over which an address or another insult still holds."""
    if symbol in (INSULT, RUBBISH):
        return REACH, symbol, 1.5 if state else 1.0 if symbol == INSULT else 0.1
    if symbol in (ADDRESS, YOU, THEM, FRONTED):
        return REACH + 1, symbol, 1.0
    return 0 if symbol == CLAUSE_END else max(state - 1, 0), symbol, 1.0


def compose(transducers: list[Transducer]) -> tuple[list[list[int]], list[list[float]]]:
    """One deterministic machine for a chain of transducers: next states and factors, by state and symbol."""
    start = (0,) * len(transducers)
    states, queue = {start: 0}, [start]
    steps, factors = [], []
    for state in queue:
        row, weights = [], []
        for symbol in range(ATTACK + 1):
            to, factor = [], 1.0
            for machine, own in zip(transducers, state):
                own, symbol, w = machine(own, symbol)
                to.append(own)
                factor *= w
            if tuple(to) not in states:
                states[tuple(to)] = len(states)
                queue.append(tuple(to))
            row.append(states[tuple(to)])
            weights.append(factor)
        steps.append(row)
        factors.append(weights)
    return steps, factors


GRAMMAR = compose([threat, negation, reported_speech, insult])


class Lexicon(dict):
    """Symbol and weight of each word; a word not listed is looked up by its beginnings, the longest first."""

    def __init__(self, words: dict[str, float], stems: dict[str, float]):
        fixed = {w: (symbol, WEIGHTS.get(symbol, 0.0)) for symbol, text in WORDS.items() for w in text.split(" ")}
        learned = {w: (INSULT, x) for w, x in words.items() if fixed.get(w, (INSULT,))[0] == INSULT}
        super().__init__(fixed | learned)
        self.stems, self.listed = stems, fixed | learned

    def __missing__(self, word: str) -> tuple[int, float]:
        if len(self) > KEPT_WORDS:
            self.clear()
            self.update(self.listed)
        if word in self.listed:
            return self.listed[word]
        found = (OTHER, 0.0)
        for n in reversed(STEMS):
            if len(word) > n and (x := self.stems.get(word[:n])):
                found = (INSULT, x)
                break
        self[word] = found
        return found


def clause_scores(text: str, lexicon: Lexicon) -> list[float]:
    """Scores of the clauses that match."""
    symbols = [lexicon[t] for t in TOKEN.findall(text.lower())]
    if not any([w for _, w in symbols]):
        return []
    steps, factors = GRAMMAR
    state, score, threats, scores = 0, 0.0, 0.0, []
    for symbol, weight in [*symbols, (CLAUSE_END, 0.0)]:
        if weight:
            if symbol >= THREAT:
                threats += weight * factors[state][symbol]
            else:
                score += weight * factors[state][symbol]
        elif symbol == CLAUSE_END:
            score += threats * factors[state][symbol]
            if score:
                scores.append(score)
            score = threats = 0.0
        state = steps[state][symbol]
    return scores


def _features(text: str, lexicon: Lexicon) -> tuple[float, float, float]:
    scores = clause_scores(text, lexicon)
    total = sum(scores)
    return math.log1p(total), math.log1p(max(scores, default=0.0)), total / (5 + math.sqrt(len(text)))


@dataclass
class ToxicityModel:
    words: dict[str, float]
    stems: dict[str, float]
    curve: np.ndarray  # intercept and slopes

    def score(self, texts: pa.Array) -> np.ndarray:
        if not hasattr(self, "_lexicon"):
            self._lexicon = Lexicon(self.words, self.stems)
        rows = np.array([_features(t, self._lexicon) for t in texts.to_pylist()]).reshape(-1, 3)
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + rows @ self.curve[1:], -50, 50)))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_lexicon"}


def learn_lexicon(sample: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Words and word beginnings by their log-odds in toxic texts.

    Each stands in one of 150 toxic texts at least, so however many texts there
    are, the lexicon holds no more than the terms of 150 texts.
    """

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, 0):
                terms, toxic = [], []
                for text, label in zip(text_column(part, 0).to_pylist(), part.column(1).to_pylist()):
                    words = {w for w in TOKEN.findall(text.lower()) if len(w) > 2}
                    words |= {w[:n] + "*" for w in words for n in STEMS if len(w) > n}
                    terms += words
                    toxic += [label] * len(words)
                yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(toxic, pa.int64())], names=["term", "toxic"])

    totals = sample.agg(F.sum("label"), F.count("*")).first()
    bad, good = totals[0] or 0, totals[1] - (totals[0] or 0)
    odds = F.log((F.col("toxic") + 0.5) / (bad + 1)) - F.log((F.col("n") - F.col("toxic") + 0.5) / (good + 1))
    found = (
        sample.mapInArrow(run, "term string, toxic long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .filter(F.col("toxic") >= 3 + bad / 150)
        .withColumn("weight", odds)
        .filter(F.col("weight") >= 2)
        .collect()
    )
    words = {r["term"]: r["weight"] for r in found if not r["term"].endswith("*")}
    return words, {r["term"][:-1]: r["weight"] for r in found if r["term"].endswith("*")}


def fit_curve(rows: np.ndarray, labels: np.ndarray, prior: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, its slopes held towards those of the grammar alone."""
    x = np.column_stack([np.ones(len(rows)), rows])
    start = np.array([-4.0, 2.0, 1.0, 0.0])
    hold = np.array([0.1, prior, prior, prior])

    def loss(curve):
        z = x @ curve
        return (np.logaddexp(0, z) - labels * z).sum() + 0.5 * (hold * (curve - start) ** 2).sum()

    curve, best = start, loss(start)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (labels - p) - hold * (curve - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(hold), slope)
        while (new := loss(curve + step)) > best and np.abs(step).max() > 1e-9:
            step = step / 2
        if new > best - 1e-9:
            break
        curve, best = curve + step, new
    return curve


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn the lexicon on two thirds of the training rows and the curve on the rest."""
    part = F.pmod(F.xxhash64(F.col(key), F.lit(1)), F.lit(3))
    training = remainder(key, 3) != 1
    words, stems = learn_lexicon(labelled_sample(docs, labels, label, training & (part != 0), rows * 2 // 3, key, text))
    lexicon = docs.sparkSession.sparkContext.broadcast((words, stems))

    def run(batches):
        own = Lexicon(*lexicon.value)
        for batch in batches:
            for cut in text_slices(batch, 0):
                found = [_features(t, own) for t in text_column(cut, 0).to_pylist()]
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.float64()) for c in zip(*found)), cut.column(1)], names=["a", "b", "c", "label"])

    rest = labelled_sample(docs, labels, label, training & (part == 0), rows // 3, key, text)
    found = rest.mapInArrow(run, "a double, b double, c double, label int").toArrow()
    table = np.column_stack([c.to_numpy() for c in found.columns]).astype(float) if found.num_rows else np.zeros((0, 4))
    return ToxicityModel(words, stems, fit_curve(table[:, :3], table[:, 3]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the key, whether it was held out of training, its score and the predicted label."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def annotate(texts: pa.Array):
        score = shared.value.score(texts)
        return {"score": score, "predicted": (score >= REJECTED_FROM).astype(np.int32)}

    found = annotate_texts(docs, annotate, "score double, predicted int", key, text, {"held_out": remainder(key, 3) == 1})
    return found.select(key, "held_out", "score", "predicted")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all columns as they are, that are not predicted toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))
    return keep_texts(docs, lambda texts: shared.value.score(texts) < REJECTED_FROM)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of every document, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))
