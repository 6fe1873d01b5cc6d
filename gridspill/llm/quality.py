"""Interpretable quality classifier based on a small set of rules over text statistics.

Shallow trees generate candidate rules (conjunctions of thresholds) and a lasso selects a sparse subset. See Friedman
and Popescu, "Predictive Learning via Rule Ensembles" (2008). Scoring is a column expression with no UDF or shuffle.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    exp,
    expr,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gridspill.llm.frames import sanitized_text, with_struct_fields
from gridspill.llm.labelled import MAX_LABELLED, sample_labelled_texts
from gridspill.session import materialize, scratch_folder

# Patterns whose match counts are divided by the text's word count.
_PER_WORD_PATTERNS = {
    "capitals_per_word": r"\p{Lu}",
    "digits_per_word": r"[0-9]",
    "symbols_per_word": r"[#$%&*+<=>@\\^_`{|}~]",
    "exclamations_per_word": r"[!?]",
    "pauses_per_word": r"[.,;:]",
}

STATISTICS = (
    "words",
    "characters_per_word",
    "words_per_line",
    "distinct_word_share",
    "distinct_line_share",
    "doubled_word_share",
    *_PER_WORD_PATTERNS,
)

_SEED = 1


class Condition(NamedTuple):
    """The predicate ``statistic > threshold`` if ``above`` is true, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


class RuleEnsemble(NamedTuple):
    """Logistic model whose log odds of good quality are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    n_trees: int = 24,
    max_depth: int = 3,
    l1_penalty: float = 0.001,
) -> RuleEnsemble:
    """Train a classifier for ``labels.quality`` (1 is good) on at most ``max_labelled`` labelled texts.

    Every path from a root in a random forest of ``n_trees`` is a candidate rule with up to ``max_depth`` conditions.
    ``l1_penalty`` is the lasso regularisation strength. If either class is missing, the model has no rules and
    predicts a smoothed base rate.
    """
    texts = sample_labelled_texts(
        docs, labels, (col("quality") == 1).cast("double"), max_labelled
    )
    stats_df = with_struct_fields(texts, text_statistics()).select("label", *STATISTICS)
    # The trees sample rows by position, so a deterministic order makes the model independent of partitioning.
    train_df = materialize(
        stats_df.orderBy(xxhash64(*stats_df.columns)).limit(max_labelled)
    )
    class_counts = dict(train_df.groupBy("label").count().collect())
    rules = (
        _extract_tree_rules(train_df, n_trees, max_depth)
        if len(class_counts) == 2
        else []
    )
    if not rules:
        return RuleEnsemble(
            math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)), {}
        )

    lasso = LogisticRegression(
        regParam=l1_penalty, elasticNetParam=1.0, standardization=False, maxIter=60
    )
    lasso_model = lasso.fit(_with_features(train_df, rule_indicators(rules)))
    weights = zip(rules, lasso_model.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        lasso_model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    The score depends only on the text. Null and empty texts are scored as texts with zero words.
    """
    scored = with_struct_fields(docs, struct(quality_score(model).alias("score")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Filter to rows that score at least ``threshold``, leaving the columns unchanged."""
    return docs.filter(quality_score(model) >= threshold)


def quality_score(model: RuleEnsemble) -> Column:
    """Compile the model into a single column expression over ``text``."""

    def predict_probability(statistics: Column) -> Column:
        terms = [
            when(_rule_predicate(rule, statistics), w).otherwise(0.0)
            for rule, w in model.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(model.intercept), *terms])))

    used_stats = {condition.statistic for rule in model.weights for condition in rule}
    return _let(
        text_statistics(tuple(name for name in STATISTICS if name in used_stats)),
        predict_probability,
    )


def rule_indicators(rules: list[Rule]) -> Column:
    """Build an indicator array from the statistic columns: 1.0 for each matching rule, otherwise 0.0.

    There are hundreds of candidate rules, so a single SQL expression avoids a Spark call per comparison.
    """
    predicates = (
        " AND ".join(
            f"{name} {'>' if above else '<='} {threshold}D"
            for name, above, threshold in rule
        )
        for rule in rules
    )
    return expr(f"array({', '.join(predicates)})").cast("array<double>")


def text_statistics(names: tuple[str, ...] = STATISTICS) -> Column:
    """Return a struct of the named statistics over the full ``text``. All are language-independent."""
    text = sanitized_text()

    def compute_statistics(split_text: Column) -> Column:
        words = split_text["words"]
        lines = split_text["lines"]
        n_words = greatest(size(words), lit(1))
        n_lines = greatest(size(lines), lit(1))
        consecutive_repeats = F.filter(words, lambda word, i: word == get(words, i - 1))
        statistics = {
            "words": size(words).cast("double"),
            "characters_per_word": length(text) / n_words,
            "words_per_line": size(words) / n_lines,
            "distinct_word_share": size(array_distinct(words)) / n_words,
            "distinct_line_share": size(array_distinct(lines)) / n_lines,
            "doubled_word_share": size(consecutive_repeats) / n_words,
        } | {
            name: regexp_count(text, lit(pattern)) / n_words
            for name, pattern in _PER_WORD_PATTERNS.items()
        }
        return struct(*(statistics[name].alias(name) for name in names))

    words = array_remove(split(text, r"\s"), "")
    lines = array_remove(split(text, "\n"), "")
    return _let(struct(words.alias("words"), lines.alias("lines")), compute_statistics)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def _rule_predicate(rule: Rule, statistics: Column) -> Column:
    predicates = (
        statistics[name] > threshold if above else statistics[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(and_, predicates)


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms as a balanced tree to keep the expression depth logarithmic."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _with_features(train_df: DataFrame, features: Column) -> DataFrame:
    return train_df.select("label", array_to_vector(features).alias("features"))


def _extract_tree_rules(
    train_df: DataFrame, n_trees: int, max_depth: int
) -> list[Rule]:
    """Fit a random forest and return its distinct root-to-node paths, read from MLlib's saved node table."""
    spark = train_df.sparkSession
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=256,
        minInstancesPerNode=2,
        seed=_SEED,
    )
    forest = classifier.fit(_with_features(train_df, array(*STATISTICS)))
    with scratch_folder(spark) as model_dir:
        forest.save(model_dir)
        nodes = {
            (tree_id, node.id): node
            for tree_id, node in spark.read.parquet(f"{model_dir}/data").collect()
        }
    return sorted(
        {
            rule
            for tree_id in range(n_trees)
            for rule in _iter_subtree_rules(nodes, tree_id, 0, ())
        }
    )


def _iter_subtree_rules(
    nodes: dict[tuple[int, int], Row], tree_id: int, node_id: int, path: Rule
) -> Iterator[Rule]:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return
    statistic = STATISTICS[node.split.featureIndex]
    threshold = node.split.leftCategoriesOrThreshold[0]
    for child_id, above in ((node.leftChild, False), (node.rightChild, True)):
        # A deeper split on the same statistic and direction is tighter, so it replaces the earlier condition.
        other_conditions = (
            condition for condition in path if condition[:2] != (statistic, above)
        )
        rule = tuple(
            sorted([*other_conditions, Condition(statistic, above, threshold)])
        )
        yield rule
        yield from _iter_subtree_rules(nodes, tree_id, child_id, rule)
