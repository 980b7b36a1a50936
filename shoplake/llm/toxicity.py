"""Score toxicity with a weighted finite-state grammar over clauses.

Every word belongs to a class: insult, threat, target, negation, reported speech or other; some phrases are insults or
threats as a whole. A first pass from the right marks threats that have a person for their object: "kill you" is one,
"people kill weeds" isn't. Small transducers, one for each way in which context changes an insult, then read a clause's
classes side by side; their composition weighs each insult or threat by all contexts at once. Insults are learned from
labelled documents, with weights.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.boosting import Trees, train
from shoplake.llm.words import LETTERS, Words, lists, map_words, window_hashes, with_columns, words_of

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER, AIMED_THREAT = range(7)
#: Words whose class is known beforehand.
KNOWN = {
    INSULT: "idiot moron stupid loser scum trash worthless pathetic disgusting clown imbecile dumb fool jerk liar filth vermin",
    THREAT: "kill hurt destroy beat smash punish strangle burn",
    TARGET: "you your yours yourself he she they them him her his their people",
    NEGATION: "not no never isn aren wasn weren don doesn didn nobody without hardly",
    REPORT: "said says say called calls wrote writes quoted quote claims claimed reported according allegedly",
}
#: Phrases that mean more than their words; the last word stands for the phrase.
PHRASES = {
    INSULT: ["piece of garbage", "waste of space", "good for nothing", "son of a bitch", "shut up", "drop dead", "go to hell", "brain dead", "sick in the head"],
    AIMED_THREAT: ["break your neck", "cut your throat", "knock your teeth out", "make you pay", "make you suffer", "you are dead", "you re dead", "watch your back",
                   "know where you live", "come for you", "find you and", "blow your head off", "put a bullet in"],
}
#: Weights of known words and phrases, as those of learned insults are: log odds.
WEIGHTS = {INSULT: 3.0, THREAT: 1.0, AIMED_THREAT: 1.0}
#: How many words behind a threat its object may stand.
REACH = 3
SIGNALS = 6
CLAUSE_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?;:\n", np.uint8))

#: Transducers: state and class give the next state and a factor for the weight of the word read. What isn't listed
#: leads to the state under None, or leaves the state as it is, with factor 1.
Transducer = dict[tuple[int, int | None], tuple[int, float]]
#: A negation holds for the next three words: "not an idiot".
NEGATED: Transducer = {
    **{(s, NEGATION): (3, 1.0) for s in range(4)}, **{(s, None): (s - 1, 1.0) for s in (1, 2, 3)},
    **{(s, c): (s - 1, 0.2) for s in (1, 2, 3) for c in (INSULT, THREAT, AIMED_THREAT)}}
#: After a verb of speech the rest of the clause is someone else's: "he called it stupid".
REPORTED: Transducer = {(0, REPORT): (1, 1.0), **{(1, c): (1, 0.5) for c in (INSULT, THREAT, AIMED_THREAT)}}
#: An insult weighs more after the person it is meant for, a threat with a person for its object; without one it is hardly one.
AIMED: Transducer = {(0, TARGET): (1, 1.0), (1, INSULT): (1, 1.5), **{(s, c): (s, f) for s in (0, 1) for c, f in ((THREAT, 0.3), (AIMED_THREAT, 1.5))}}


def compose(*parts: Transducer) -> dict[tuple[tuple[int, ...], int], tuple[tuple[int, ...], float]]:
    """One transducer that runs all parts side by side and multiplies their factors."""
    first = (0,) * len(parts)
    whole, open_ = {}, [first]
    while open_:
        states = open_.pop()
        for word in range(AIMED_THREAT + 1):
            steps = [p.get((s, word), p.get((s, None), (s, 1.0))) for p, s in zip(parts, states)]
            after = tuple(s for s, _ in steps)
            whole[states, word] = after, float(np.prod([f for _, f in steps]))
            if (after, OTHER) not in whole and after not in open_ and after != states:
                open_.append(after)
    return whole


GRAMMAR = compose(NEGATED, REPORTED, AIMED)


def clause_weight(classes: Iterable[int], weights: Iterable[float]) -> float:
    """The weight of a clause's insults and threats in their contexts."""
    state, total = (0, 0, 0), 0.0
    for c, w in zip(classes, weights):
        state, factor = GRAMMAR[state, c]
        total += factor * w
    return total


def aim(classes: np.ndarray, clause: np.ndarray) -> np.ndarray:
    """``classes`` in which a threat with a target among the next REACH words of its clause is an aimed one."""
    aimed = classes.copy()
    for step in range(1, REACH + 1):
        meant = (classes[:-step] == THREAT) & (classes[step:] == TARGET) & (clause[:-step] == clause[step:])
        aimed[:-step][meant] = AIMED_THREAT
    return aimed


class Lexicon:
    """Classes and weights of words and phrases, found by the words' hashes."""

    def __init__(self, insults: dict[str, float]):
        entries = {w: (c, WEIGHTS.get(c, 0.0)) for c, known in KNOWN.items() for w in known.split()}
        entries |= {w: (INSULT, weight) for w, weight in insults.items()}
        hashes = self._hashes(entries)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.classes, self.weights = (np.array(x)[order] for x in zip(*entries.values()))
        #: By length: hash, class and place behind the words' entries.
        self.phrases: dict[int, list[tuple[np.uint64, int, int]]] = {}
        for number, (c, phrase) in enumerate((c, p) for c, own in PHRASES.items() for p in own):
            parts = phrase.split()
            self.phrases.setdefault(len(parts), []).append((window_hashes(self._hashes(parts), len(parts))[0], c, len(entries) + number))

    @staticmethod
    def _hashes(words: Iterable[str]) -> np.ndarray:
        encoded = [w.encode() for w in words]
        return words_of(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)]), LETTERS).hashes()

    def read(self, words: Words, clause: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entry, class and weight of each word; phrases within a clause count at their last word."""
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        classes, weights = aim(np.where(known, self.classes[at], OTHER), clause), np.where(known, self.weights[at], 0.0)
        for length, phrases in self.phrases.items():
            windows = window_hashes(hashes, length)
            for phrase, c, entry in phrases:
                last = np.flatnonzero(windows == phrase) + length - 1
                last = last[clause[last] == clause[last - length + 1]]
                at[last], classes[last], weights[last] = entry, c, WEIGHTS[c]
        return at, classes, weights


def _signals(lexicon: Lexicon):
    """Of each text: the weight of all clauses, of the heaviest, and how many have weight; the number of different
    insults and threats, and the weights of the heaviest two."""
    def make(batch: pa.RecordBatch, words: Words) -> pa.RecordBatch:
        ends = np.concatenate([[0], np.cumsum(CLAUSE_ENDS[words.data], dtype=np.int64)])
        clause = np.zeros(len(words), dtype=np.int64)
        clause[1:] = np.cumsum(ends[words.starts[1:]] > ends[words.ends[:-1]])
        text = words.text_of_word()
        clause += text  # the next text starts a clause
        entries, classes, weights = lexicon.read(words, clause)
        found = np.zeros((batch.num_rows, SIGNALS))
        hits = np.flatnonzero(weights > 0)
        for c in np.unique(clause[hits]).tolist():
            a, b = np.searchsorted(clause, [c, c + 1])
            weight, row = clause_weight(classes[a:b].tolist(), weights[a:b].tolist()), found[text[a]]
            row[:3] = row[0] + weight, max(row[1], weight), row[2] + 1
        for i in np.unique(text[hits]).tolist():
            own = hits[slice(*np.searchsorted(text[hits], [i, i + 1]))]
            _, one = np.unique(entries[own], return_index=True)
            heavy = np.sort(weights[own[one]])[::-1]
            found[i, 3:5 + (len(heavy) > 1)] = (len(heavy), *heavy[:2])
        return pa.record_batch({"doc_id": batch.column("doc_id"), "signals": lists(found.ravel(), np.full(len(found), SIGNALS))})
    return map_words(LETTERS, "text", make)


def learn_insults(docs: DataFrame) -> dict[str, float]:
    """All words that mark documents (text, label) as toxic, with weights. The documents are a bounded sample, and so are the words.

    The weight is a low estimate of the log odds that a document with the word is toxic, from document counts.
    """
    text = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0)))
    counts = docs.select("label", F.explode(words).alias("word")).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).where("toxic >= 3")
    total = docs.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(toxic / clean * ((total[1] or 0) + 1) / ((total[0] or 0) + 1)) - 1.5 * F.sqrt(1 / toxic + 1 / clean)
    found = counts.select("word", odds.alias("weight")).where("weight > 1")
    return {r.word: r.weight for r in found.collect()}


def _calibrate(signals: DataFrame) -> Trees:
    """Fit to rows whose id is a struct of doc_id and label."""
    table = signals.select("signals", "doc_id.*").orderBy("doc_id", "label").select("signals", F.col("label").cast("double")).toArrow()
    rows = table.column("signals").combine_chunks().flatten().to_numpy().reshape(-1, SIGNALS)
    return train(rows, table.column("label").to_numpy(), trees=60, depth=3, least=3)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 30_000) -> DataFrame:
    """(doc_id, score) of each row of ``docs`` (doc_id, text): the probability that the text is toxic.

    At most ``sample`` rows of ``labels`` (doc_id, label 0 or 1; null labels are left out), drawn by a hash of doc_id,
    are learned from: two thirds give the insults, the others turn clause weights into a probability. Null and empty
    texts have no clauses and score as any text without insults; without labels every score is 0.5. Repeated rows get
    equal scores; other columns are left out.
    """
    docs = docs.select("doc_id", "text")
    drawn = labels.where("label is not null").select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "label").limit(sample)
    part = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(3))
    taught = docs.join(drawn, "doc_id").checkpoint()
    lexicon = Lexicon(learn_insults(taught.where(part > 0)))

    def signals(texts: DataFrame) -> DataFrame:
        return texts.mapInArrow(_signals(lexicon), with_columns(texts.select("doc_id"), "signals array<double>"))

    model = _calibrate(signals(taught.where(part == 0).select(F.struct("doc_id", "label").alias("doc_id"), "text")))

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("signals").flatten().to_numpy().reshape(-1, SIGNALS)
                yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": model.score(rows)})
    return signals(docs).mapInArrow(run, with_columns(docs.select("doc_id"), "score double"))
