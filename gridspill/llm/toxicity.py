"""Toxicity scoring with a chain of linear classifiers, one per category.

Each classifier takes term-presence features and the probabilities of the preceding categories; see Read et al.,
"Classifier Chains for Multi-label Classification" (2011). Training uses out-of-fold predictions for those
probabilities, so a later classifier weights an earlier one by how well it performs on unseen texts.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    first,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gridspill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    list_sums,
)
from gridspill.llm.frames import apply_text_udf, with_struct_fields
from gridspill.llm.labelled import MAX_LABELLED, sample_labelled_texts
from gridspill.llm.lasso import fit_lasso, sigmoid, build_sparse_columns
from gridspill.llm.words import Tokens, distinct_tokens, tokenize
from gridspill.operators.selection import top_per_key
from gridspill.session import materialize

# Common English words used to assign an abuse category to texts already labelled toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "vile",
        "worthless",
    ),
}

# Term prefixes are also features, so the model generalises to word forms missing from the labelled data.
_STEM_LENGTHS = (4, 6)

# Minimum chi-square statistic for a feature to be selected (p = 0.01).
_MIN_CHI_SQUARE = 6.63

# Minimum ratio of a feature's rate in positives to its rate in negatives. Excludes words that only signal the language.
_MIN_LIFT = 5


class ClassifierChain(NamedTuple):
    """A fitted chain. The log odds of category ``c`` are ``intercepts[c]``, plus ``weights[c, f]`` for each feature
    ``f`` in the text, plus ``links[c, e]`` times the probability of each earlier category ``e``.
    """

    categories: tuple[str, ...]
    features: list[str]
    intercepts: np.ndarray
    weights: np.ndarray
    links: np.ndarray


class TrainingConfig(NamedTuple):
    """Training settings. ``max_labelled`` (texts) and ``max_features`` (per classifier) limit the in-memory fit."""

    max_labelled: int = MAX_LABELLED
    max_features: int = 4096
    folds: int = 4
    penalty: float = 0.5


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Train a classifier chain on the 0/1 columns of ``labels`` named in ``categories``, in that order.

    Null labels are ignored for their category. Identical texts are deduplicated and count as positive if any copy is.
    A category with no positive or no negative examples falls back to its smoothed base rate.
    """
    label = array(*((col(name) == 1).cast("int") for name in categories))
    label_or_null = when(array_max(label).isNotNull(), label)
    return _fit_chain(
        sample_labelled_texts(docs, labels, label_or_null, settings.max_labelled),
        tuple(categories),
        settings,
    )


def train_chain_from_flag(
    docs: DataFrame,
    labels: DataFrame,
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    settings: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Train a chain like ``train_chain``, from labels that only have a ``toxic`` flag.

    A toxic text is a positive example of each category whose seed words it contains, or of ``other_abuse`` if none
    match. The last category is ``toxic`` itself. Seed words are only used to derive labels, not for scoring.
    """
    texts = sample_labelled_texts(
        docs, labels, col("toxic") == 1, settings.max_labelled
    )
    patterns = (
        rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b"
        for words in seed_words.values()
    )
    seed_labels = array(
        *(
            (col("label") & col("text").rlike(pattern)).cast("int")
            for pattern in patterns
        )
    )
    toxic = col("label").cast("int")
    label = concat(seed_labels, array(toxic - array_max(seed_labels), toxic))
    return _fit_chain(
        texts.withColumn("label", label),
        (*seed_words, "other_abuse", "toxic"),
        settings,
    )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add ``p_<category>`` for each category, and ``flagged``, true if the last probability exceeds ``threshold``.

    Texts are scored in full and each term counts once regardless of position, so length does not dilute the score. Null
    and empty texts get the same probabilities as a text with no matching features.
    """
    names = [f"p_{category}" for category in chain.categories]
    scored = with_struct_fields(docs, struct(_probabilities(chain).alias("flagged")))
    prob_columns = {name: col("flagged")[i] for i, name in enumerate(names)}
    return scored.withColumns(
        prob_columns | {"flagged": prob_columns[names[-1]] > threshold}
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_toxicity`` does not flag, unchanged."""
    return docs.filter(_probabilities(chain)[len(chain.categories) - 1] <= threshold)


def _probabilities(chain: ClassifierChain) -> Column:
    return apply_text_udf(partial(_predict, chain), "array<double>")


def _predict(chain: ClassifierChain, texts: pa.Array) -> pa.Array:
    features = _extract_features(texts, pa.array(chain.features, pa.string()))
    probs = np.zeros((len(texts), len(chain.categories)))
    for category, intercept in enumerate(chain.intercepts):
        feature_scores = list_sums(
            chain.weights[category, features.codes], features.bounds
        )
        probs[:, category] = sigmoid(
            intercept + feature_scores + (probs * chain.links[category]).sum(axis=1)
        )
    return to_list_array(
        probs.ravel(), np.arange(len(texts) + 1) * len(chain.categories)
    )


def _extract_features(texts: pa.Array, vocabulary: pa.Array | None = None) -> Tokens:
    """Return the distinct terms and stems of each text, restricted to ``vocabulary`` if given."""
    tokens = tokenize(texts)
    names = pa.concat_arrays(
        [
            tokens.vocabulary,
            *(_stems(tokens.vocabulary, length) for length in _STEM_LENGTHS),
        ]
    )
    vocabulary = names.drop_null().unique() if vocabulary is None else vocabulary
    codes_by_term = (
        pc.index_in(names, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_LENGTHS), -1)
        .T
    )

    has_feature = (codes_by_term >= 0).any(axis=1)[tokens.codes]
    codes = codes_by_term[tokens.codes[has_feature]]
    offsets = lengths_to_offsets((codes >= 0).sum(axis=1))[
        lengths_to_offsets(has_feature)[tokens.bounds]
    ]
    return distinct_tokens(Tokens(vocabulary, codes[codes >= 0], offsets))


def _stems(words: pa.Array, length: int) -> pa.Array:
    """Return the first ``length`` characters of each word followed by a hyphen, or null for shorter words."""
    return pc.if_else(
        pc.less(pc.utf8_length(words), length),
        None,
        pc.utf8_replace_slice(words, length, 2**31, "-"),
    )


def _feature_lists(texts: pa.Array) -> pa.Array:
    features = _extract_features(texts)
    return to_list_array(features.vocabulary.take(features.codes), features.bounds)


def _fit_chain(
    texts: DataFrame, categories: tuple[str, ...], settings: TrainingConfig
) -> ClassifierChain:
    """Fit each category once per held-out fold to get out-of-fold probabilities, then once on all examples."""
    examples = _build_training_examples(texts, len(categories), settings)
    table = examples.select("example", "fold", "label").toArrow().sort_by("example")
    folds = table["fold"].to_numpy()
    labels = (
        from_list_array(table["label"])[0].astype(float).reshape(-1, len(categories)).T
    )
    selected = _select_features(examples, folds, labels, settings)
    postings = _build_inverted_index(
        examples, table["example"].to_numpy(), sorted(set().union(*selected.values()))
    )

    all_rows = np.arange(len(folds))
    oof_cols = []
    final_fits = []
    for category, label in enumerate(labels):
        out_of_fold = np.zeros(len(folds))
        for held_out in range(settings.folds + 1):
            names = selected[category, held_out]
            design = build_sparse_columns(
                [
                    *oof_cols,
                    *((postings[name], np.ones(len(postings[name]))) for name in names),
                ]
            )
            train_mask = (folds != held_out) & ~np.isnan(label)
            intercept, weights, probs = fit_lasso(
                design, np.nan_to_num(label), train_mask, settings.penalty
            )
            out_of_fold[folds == held_out] = probs[folds == held_out]
        final_fits.append(
            (
                intercept,
                weights[:category],
                dict(zip(names, weights[category:], strict=True)),
            )
        )
        oof_cols.append((all_rows, out_of_fold))

    features = sorted(
        {
            name
            for _, _, weights in final_fits
            for name, weight in weights.items()
            if weight
        }
    )
    return ClassifierChain(
        categories,
        features,
        np.array([intercept for intercept, _, _ in final_fits]),
        np.array(
            [
                [weights.get(name, 0.0) for name in features]
                for _, _, weights in final_fits
            ]
        ),
        np.array(
            [
                np.pad(links, (0, len(categories) - len(links)))
                for _, links, _ in final_fits
            ]
        ),
    )


def _build_training_examples(
    texts: DataFrame, n_categories: int, settings: TrainingConfig
) -> DataFrame:
    """Materialize one row per distinct text, with ``example``, ``fold``, ``label`` and ``features``."""
    label = array(*(F.max(col("label")[category]) for category in range(n_categories)))
    by_text = texts.groupBy(xxhash64("text").alias("example"))
    distinct = by_text.agg(first("text").alias("text"), label.alias("label"))
    fold = pmod("example", lit(settings.folds)).alias("fold")
    features = apply_text_udf(_feature_lists, "array<string>").alias("features")
    return materialize(distinct.select("example", fold, "label", features))


def _select_features(
    examples: DataFrame, folds: np.ndarray, labels: np.ndarray, settings: TrainingConfig
) -> dict[tuple[int, int], list[str]]:
    """Select the top features by chi-square for each category and held-out fold.

    Scores use only the other folds, which prevents label leakage. Fold index ``settings.folds`` holds nothing out.
    """
    fits = list(product(range(len(labels)), range(settings.folds + 1)))
    cells = list(product(range(len(labels)), range(settings.folds), (0, 1)))
    exploded = examples.select(explode("features").alias("feature"), "fold", "label")
    count_exprs = (
        count_if((col("fold") == f) & (col("label")[c] == value))
        for c, f, value in cells
    )
    counts = exploded.groupBy("feature").agg(array(*count_exprs).alias("tallies"))

    def score_feature(category: int, held_out: int) -> Column:
        train_folds = [fold for fold in range(settings.folds) if fold != held_out]
        doc_freqs = [
            sum(
                col("tallies")[cells.index((category, fold, y))] for fold in train_folds
            )
            for y in (0, 1)
        ]
        class_sizes = [
            float(np.sum((labels[category] == y) & (folds != held_out))) for y in (0, 1)
        ]
        return _chi_square(*doc_freqs, *class_sizes)

    scored = counts.select(
        "feature",
        posexplode(array(*(score_feature(*fit) for fit in fits))).alias("fit", "score"),
    )
    significant = scored.filter(col("score") >= _MIN_CHI_SQUARE)
    top_features = top_per_key(
        significant, ["fit"], [desc("score"), "feature"], settings.max_features, "rank"
    )
    selected = defaultdict(list)
    for fit, feature in sorted(top_features.select("fit", "feature").collect()):
        selected[fits[fit]].append(feature)
    return selected


def _chi_square(
    neg_freq: Column, pos_freq: Column, n_negative: float, n_positive: float
) -> Column:
    """Return the chi-square statistic of a feature's 2x2 contingency table.

    Null unless the feature occurs in at least two positive texts and its lift exceeds ``_MIN_LIFT``.
    """
    determinant = pos_freq * n_negative - neg_freq * n_positive
    doc_freq = neg_freq + pos_freq
    total = n_negative + n_positive
    score = try_divide(
        determinant * determinant * total,
        doc_freq * (total - doc_freq) * n_negative * n_positive,
    )
    return when(
        (pos_freq >= 2) & (pos_freq * n_negative > _MIN_LIFT * neg_freq * n_positive),
        score,
    )


def _build_inverted_index(
    examples: DataFrame, ids: np.ndarray, features: list[str]
) -> dict[str, np.ndarray]:
    """Map each feature to the indices in ``ids`` of the examples that contain it."""
    selected = examples.sparkSession.createDataFrame(
        pa.table({"feature": pa.array(features, pa.string())})
    )
    matched = examples.select("example", explode("features").alias("feature")).join(
        broadcast(selected), "feature"
    )
    table = (
        matched.groupBy("feature")
        .agg(sort_array(collect_list("example")).alias("examples"))
        .toArrow()
    )
    postings, offsets = from_list_array(table["examples"])
    return dict(
        zip(
            table["feature"].to_pylist(),
            np.split(np.searchsorted(ids, postings), offsets[1:-1]),
            strict=False,
        )
    )
