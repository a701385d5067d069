"""Score toxicity using weak supervision.

1. Lexicons and patterns act as labelling functions (voters) on every text. Manual labels, if
   available, add lexicons for the languages and slang in the corpus.
2. A generative label model estimates the voters' accuracies and correlations from their votes,
   and converts each text's votes into a probability.
3. A logistic regression is trained on those probabilities. Its features include words and stems as
   well as votes, so it also learns abusive terms that only co-occur with those the voters match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, posexplode, xxhash64

from fundwatch.llm.arrays import to_list_array
from fundwatch.llm.batches import apply_text_udf
from fundwatch.llm.corpus import in_sample, select_id_and_text
from fundwatch.llm.label_model import LabelModel, fit_label_model, unpack_votes
from fundwatch.llm.voters import Cues, Lexicon, Voters, select_predictive_cues
from fundwatch.relational import broadcast_if_few_rows, lookup
from fundwatch.sources.folders import Scratch

MAX_EXAMPLES = 30_000
THRESHOLD = 0.7

_REG_PARAM = 0.05
_MAX_ITERATIONS = 40


@dataclass(frozen=True)
class Features:
    """Binary text features: which voters fire, and which of the ``cues`` are present."""

    voters: Voters
    cues: pa.Array

    @property
    def names(self) -> list[str]:
        """Feature names in index order."""
        return [f"vote:{name}" for name in self.voters.names] + self.cues.to_pylist()

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and feature indices of all active features, sorted by text index."""
        cues = Cues(texts)
        n_voters = len(self.voters.names)
        vote_text_idx, voter_idx = np.nonzero(
            unpack_votes(self.voters.vote(texts, cues), n_voters)
        )
        cue_text_idx, cue_idx = cues.among(self.cues)
        text_idx = np.append(vote_text_idx, cue_text_idx)
        feature_idx = np.append(voter_idx, cue_idx + n_voters)
        order = np.argsort(text_idx, kind="stable")
        return text_idx[order], feature_idx[order]


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear model over ``features``, with the label model that produced its training labels."""

    features: Features
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        text_idx, feature_idx = self.features.of(texts)
        margin = self.intercept + np.bincount(
            text_idx, self.weights[feature_idx], len(texts)
        )
        return pa.array(0.5 + 0.5 * np.tanh(margin / 2))


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters = Voters.english(),
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityClassifier:
    """Train a classifier on ``docs`` and optional manual ``labels`` (``doc_id, toxic``).

    The label model is fitted to vote counts from all documents. Additional lexicons are learned
    from at most ``max_examples`` manually labelled documents, and the classifier is fitted to about
    as many labelled by the label model. Null labels and ids are ignored, and multiple labels for a
    document are averaged. With no training data, the classifier relies on the given voters as is.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    if labels is None:
        labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    with Scratch(spark) as scratch:
        manual_labels = broadcast_if_few_rows(
            scratch.save(_sample_manual_labels(labels, max_examples))
        )
        labelled_docs = scratch.save(
            lookup(docs, manual_labels, "doc_id").select("text", "label")
        )
        voters = _add_learned_lexicons(
            select_predictive_cues(labelled_docs, scratch), voters
        )
        label_model, n_docs = _fit_label_model(docs, labelled_docs, voters)

        def compute_posterior(texts: pa.Array) -> pa.Array:
            return pa.array(label_model.posterior(voters.vote(texts, Cues(texts))))

        examples = scratch.save(
            docs.filter(in_sample(max_examples, n_docs)).select(
                "text",
                apply_text_udf(compute_posterior, "double", "text").alias("label"),
            )
        )
        features = Features(
            voters, pa.array(select_predictive_cues(examples, scratch), pa.string())
        )
        weighted_examples = scratch.save(
            _build_weighted_examples(examples, features, label_model)
        )
        return ToxicityClassifier(
            features,
            label_model,
            *_fit_logistic_regression(weighted_examples, features),
        )


def score_toxicity(
    docs: DataFrame, classifier: ToxicityClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= threshold) per row.

    The score depends only on the full text. A null or empty text gets the same score as any other
    text with no active features.
    """
    score = apply_text_udf(classifier.probabilities, "double", "text").alias("score")
    scored = select_id_and_text(docs).select("doc_id", score)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_manual_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("double")
    ).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("toxic").alias("label"))
    return mean_labels.orderBy(xxhash64("doc_id")).limit(max_examples)


def _add_learned_lexicons(cues: list[str], voters: Voters) -> Voters:
    learned_lexicons = {
        "learned_words": Lexicon([cue for cue in cues if not cue.endswith("*")]),
        "learned_stems": Lexicon([cue for cue in cues if cue.endswith("*")]),
        "many_learned_cues": Lexicon(cues).dense(),
    }
    return Voters({**voters.lexicons, **learned_lexicons}, voters.patterns)


def _fit_label_model(
    docs: DataFrame, labelled_docs: DataFrame, voters: Voters
) -> tuple[LabelModel, int]:
    """Return the fitted label model and the document count. Collects one row per vote pattern."""

    def build_vote_rows(
        texts: DataFrame, doc_count: int, toxic: Column, clean: Column
    ) -> DataFrame:
        pattern = apply_text_udf(
            lambda batch: pa.array(voters.vote(batch, Cues(batch))), "bigint", "text"
        )
        return texts.select(pattern, lit(doc_count), clean, toxic).toDF(
            "pattern", *count_columns
        )

    count_columns = ("seen", "clean", "toxic")
    corpus_votes = build_vote_rows(docs, 1, lit(0.0), lit(0.0))
    labelled_votes = build_vote_rows(labelled_docs, 0, col("label"), 1 - col("label"))
    counts = (
        corpus_votes.union(labelled_votes)
        .groupBy("pattern")
        .sum(*count_columns)
        .toArrow()
        .sort_by("pattern")
    )
    patterns, doc_counts, clean, toxic = (
        column.to_numpy() for column in counts.columns
    )
    labelled = np.column_stack([clean, toxic])
    unlabelled = np.maximum(doc_counts - clean - toxic, 0)
    return fit_label_model(patterns, unlabelled, labelled, len(voters.names)), int(
        doc_counts.sum()
    )


def _build_weighted_examples(
    examples: DataFrame, features: Features, label_model: LabelModel
) -> DataFrame:
    """Return ``present, label, weight``, with one toxic and one clean row per feature set.

    Adds a synthetic example for each voter firing alone, labelled with its accuracy, and one with
    no votes. This gives voters that never fired some weight and ensures both labels are present.
    """
    feature_names = pa.array(features.names)

    def extract_features(texts: pa.Array) -> pa.Array:
        text_idx, feature_idx = features.of(texts)
        return to_list_array(
            feature_names.take(feature_idx),
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        )

    accuracies = label_model.accuracies()
    synthetic_examples = pa.table(
        {
            "present": [[name] for name in features.names[: len(accuracies)]] + [[]],
            "label": np.append(
                accuracies, label_model.posterior(np.zeros(1, np.int64))
            ),
        }
    )
    observed_examples = examples.select(
        apply_text_udf(extract_features, "array<string>", "text").alias("present"),
        "label",
    )
    return (
        observed_examples.union(
            examples.sparkSession.createDataFrame(synthetic_examples)
        )
        .groupBy("present")
        .agg(array(F.sum(1 - col("label")), F.sum("label")).alias("weights"))
        .select("present", posexplode("weights").alias("label", "weight"))
    )


def _fit_logistic_regression(
    weighted_examples: DataFrame, features: Features
) -> tuple[np.ndarray, float]:
    vectorizer = CountVectorizerModel.from_vocabulary(
        features.names, "present", "features"
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=_REG_PARAM / weighted_examples.agg(F.sum("weight")).first()[0],
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    ).fit(vectorizer.transform(weighted_examples))
    return model.coefficients.toArray(), model.intercept
