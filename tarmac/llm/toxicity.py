"""Score texts for toxicity with a learned lexicon that also catches misspelled terms.

The lexicon holds words and stems that are frequent in texts labelled toxic and rare in others.
It is a trie; a word is looked up by running its Levenshtein automaton through the trie.  Before
an edit the automaton follows one path; after it, it accepts a single ending, and each node of the
trie knows the endings below it.  Each hit counts as abuse or, if the words
around it quote or report, as quotation; a logistic regression weighs both.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.common import checkpointed, ids_and_texts, read_corpus

#: Labelled texts from which lexicon and weights are learned, at most.
TRAINING_TEXTS = 20_000
#: Texts labelled toxic in which a term must occur, and how much more often than in others (log odds)
#: it must be even if chance raised the estimate by two standard errors.
LEAST_TEXTS, LEAST_ODDS, STANDARD_ERRORS = 5, 1.5, 2.0
STEM_LETTERS = range(4, 11)
#: Shorter terms have too many innocent neighbours to be searched with an edit.
MISSPELLED_LETTERS = 5
#: Characters on either side of a hit that are its context.
CONTEXT = 30

WORD = re.compile(r"[^\W\d_]+")
QUOTING = re.compile(r"[\"“”„«»‘]|\b(?:said|says|wrote|called|quote[sd]?|word|term|dit|écrit|sagte|schrieb|dijo|escribió)\b")
FEATURES = ("abuse", "most_abuse", "quotation", "misspelled")
WORD_MEMORY = 500_000


class Node:
    """A node of the trie: its children, and the weights of all endings below it, whole and without their first letter."""

    __slots__ = ("children", "endings", "cut_endings")

    def __init__(self) -> None:
        self.children: dict[str, Node] = {}
        self.endings: dict[str, float] = {}
        self.cut_endings: dict[str, float] = {}


class Lexicon:
    """Weighted terms; one that ends with ``*`` is a stem and matches any word that begins with it."""

    def __init__(self, terms: Iterable[tuple[str, float]]):
        self.words: dict[str, float] = {}
        self.stems: dict[str, float] = {}
        self.trie = Node()
        for term, weight in terms:
            if term.endswith("*"):
                self.stems[term[:-1]] = weight
                continue
            self.words[term] = weight
            if len(term) >= MISSPELLED_LETTERS:
                self.insert(term, weight)
        self.known: dict[str, tuple[float, bool]] = {}

    def insert(self, term: str, weight: float) -> None:
        node = self.trie
        for i in range(len(term) + 1):
            node.endings[term[i:]] = weight
            if i < len(term):
                node.cut_endings[term[i + 1 :]] = max(weight, node.cut_endings.get(term[i + 1 :], 0.0))
                node = node.children.setdefault(term[i], Node())

    def misspelled(self, word: str) -> float:
        """The highest weight of a term that at most one edit turns into ``word``; 0 if there is none."""
        best, node = 0.0, self.trie
        for i, letter in enumerate(word):
            rest = word[i + 1 :]
            best = max(
                best,
                node.endings.get(rest, 0.0),  # the word has this letter too many
                node.cut_endings.get(rest, 0.0),  # the term has another one, or the same
                node.cut_endings.get(word[i:], 0.0),  # the word lacks one before it
            )
            if letter not in node.children:
                return best
            node = node.children[letter]
        return max(best, node.endings.get("", 0.0), node.cut_endings.get("", 0.0))

    def look_up(self, word: str) -> tuple[float, bool]:
        """Weight of a word, and whether it counts as misspelled."""
        found = self.known.get(word)
        if found is None:
            weight = self.words.get(word, 0.0)
            for n in STEM_LETTERS:
                weight = max(weight, self.stems.get(word[:n], 0.0))
            found = (weight, False)
            if not weight and len(word) >= MISSPELLED_LETTERS - 1:
                weight = self.misspelled(word)
                found = (weight, weight > 0)
            if len(self.known) > WORD_MEMORY:
                self.known.clear()
            self.known[word] = found
        return found

    def features(self, text: str) -> list[float]:
        """Sums of weights in a text: abuse, its strongest hit, quotation, misspelled terms."""
        text = text.lower()
        hits = {w: f for w in set(WORD.findall(text)) if (f := self.look_up(w))[0]}
        abuse = most = quotation = misspelled = 0.0
        seen = set()
        for match in WORD.finditer(text) if hits else ():
            if match[0] not in hits:
                continue
            weight, changed = hits[match[0]]
            around = text[max(0, match.start() - CONTEXT) : match.start()] + "\n" + text[match.end() : match.end() + CONTEXT]
            quoted = bool(QUOTING.search(around))
            if (match[0], quoted) in seen:
                continue
            seen.add((match[0], quoted))
            if quoted:
                quotation += weight
            elif changed:
                misspelled += weight
            else:
                abuse, most = abuse + weight, max(most, weight)
        return [abuse, most, quotation, misspelled]


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are never learned from: a fifth, by a checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def learn_lexicon(training: DataFrame) -> list[tuple[str, float]]:
    """Terms with their log odds, from ``text`` and ``toxic`` of labelled texts, a bounded number of them."""
    total = training.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    toxic, clean = total[1], total[0] - total[1]
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    stems = F.array_distinct(F.flatten(F.array(*(
        F.transform(F.filter("words", lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEM_LETTERS
    ))))
    terms = training.select("toxic", words.alias("words")).select("toxic", F.explode(F.concat("words", stems)).alias("term"))
    counts = terms.groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).where(F.col("bad") >= LEAST_TEXTS)
    bad, good = F.col("bad") + 0.5, F.col("n") - F.col("bad") + 0.5
    odds = F.log(bad / (toxic + 1)) - F.log(good / (clean + 1))
    surely = counts.withColumn("odds", odds).where(odds - STANDARD_ERRORS * F.sqrt(1 / bad + 1 / good) >= LEAST_ODDS)
    return [(r.term, r.odds) for r in surely.collect()]


def lexicon_features(text: Column, terms: list[tuple[str, float]]) -> Column:
    """``Lexicon.features`` of a text column."""
    lexicons: list[Lexicon] = []  # each worker builds its own once

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def compute(texts: pa.Array) -> pa.Array:
        if not lexicons:
            lexicons.append(Lexicon(terms))
        return pa.array((lexicons[0].features(t.as_py() or "") for t in texts), pa.list_(pa.float64()))

    return compute(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every text, learned from the labels of those not held out.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows without either are left out, and of
    repeated ids and of equal texts the highest label counts.  Without labels of both kinds every score is the share
    of toxic ones.  A null or empty text has no hits and gets the score of a text without any;
    repeated rows are scored each on their own.
    """
    texts = ids_and_texts(docs)
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    some = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_texts)
    labelled = texts.join(F.broadcast(some), "doc_id")  # at most training_texts ids
    # A text that was copied often would otherwise bring each of its words into the lexicon.
    training = checkpointed(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))
    terms = learn_lexicon(training)
    rows = checkpointed(training.select("toxic", lexicon_features(F.col("text"), terms).alias("features")))
    share = rows.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    result = texts.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), lexicon_features(F.col("text"), terms).alias("features"))
    if 0 < share < 1:
        model = LogisticRegression(featuresCol="vector", labelCol="toxic", regParam=0.001).fit(
            rows.select("toxic", array_to_vector("features").alias("vector"))
        )
        total = sum((float(w) * F.get("features", F.lit(i)) for i, w in enumerate(model.coefficients)), F.lit(float(model.intercept)))
        score = 1 / (1 + F.exp(-total))
    else:
        score = F.lit(float(share))
    return result.select("doc_id", "held_out", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity_scores(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels"))
