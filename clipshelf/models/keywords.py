"""Classify products by keyword based on their titles.

Each word in a title votes for the keywords it has appeared under. The model is a table of vote weights,
so it is trained with an aggregation, applied with a join, and scales to any number of words and keywords.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    desc,
    expr,
    md5,
    sort_array,
    unhex,
    zeroifnull,
)

from clipshelf.functions.text import tokenize_title
from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import written
from clipshelf.operators.picks import first_per_key
from clipshelf.sources.workspace import Workspace

# Smoothing pseudo-count added to each word's title total, so a word seen once does not get full confidence.
_PRIOR_TITLES = 2

# Each pass aggregates only the votes above its threshold. A word's keyword shares sum to less than one, so it has
# fewer than 8 votes above the first threshold regardless of the number of keywords. The last pass includes all votes.
_WEIGHT_THRESHOLDS = (*(10**9 // max_votes**2 for max_votes in (8, 64, 512, 4096)), 0)


def _with_title_words(products: DataFrame) -> DataFrame:
    """Add a ``words`` column with each title's distinct words, sorted so that equal word sets give equal arrays."""
    return products.withColumn(
        "words", sort_array(array_distinct(tokenize_title("title")))
    )


def fit_vote_weights(training_df: DataFrame) -> DataFrame:
    """Compute the vote ``weight`` of each word and keyword pair, plus a null-word row with the most frequent keyword.

    The weight is the keyword's squared share of the word's titles, which favours words specific to one keyword.
    Weights are integers so that sums, and therefore ties, do not depend on summation order.
    """
    words = _with_title_words(training_df).selectExpr(
        "explode(words) as word", "keyword"
    )
    pair_counts = words.groupBy("word", "keyword").agg(count("*").alias("titles"))
    word_totals = pair_counts.groupBy("word").agg(F.sum("titles").alias("all_titles"))
    votes = lookup(pair_counts, word_totals, ["word"]).selectExpr(
        "word",
        "keyword",
        f"ceil(1e9 * pow(titles / (all_titles + {_PRIOR_TITLES}), 2)) as weight",
    )
    fallback_keyword = (
        training_df.groupBy("keyword")
        .count()
        .orderBy(desc("count"), "keyword")
        .limit(1)
    )
    return votes.unionByName(
        fallback_keyword.select("keyword"), allowMissingColumns=True
    )


def _prune_candidates(
    word_sets: DataFrame, votes: DataFrame, threshold: int
) -> DataFrame:
    """Return the keywords that can still rank first for each word set after summing the votes above ``threshold``.

    ``rivals`` is the number of other candidates. A word's ``slack`` is its largest excluded vote, an upper bound on
    what it can add to any other keyword. If the total slack alone could put a keyword first, the word set is
    unresolved and gets a single row flagged ``is_open`` instead.
    """
    slack_bounds = (
        votes.filter(f"weight <= {threshold}")
        .groupBy("word")
        .agg(F.max("weight").alias("slack"))
    )
    top_votes = lookup(
        votes.filter(f"weight > {threshold}"), slack_bounds, ["word"]
    ).selectExpr("word", "keyword", "weight", "weight - zeroifnull(slack) as surplus")
    words = word_sets.selectExpr("wording", "explode(words) as word")
    partial_scores = (
        lookup(
            words,
            top_votes.unionByName(slack_bounds, allowMissingColumns=True),
            ["word"],
            "inner",
        )
        .repartition("wording")
        .groupBy("wording", "keyword")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("weight", "surplus", "slack")
            )
        )
    )
    window = Window.partitionBy("wording")
    return (
        partial_scores.withColumns(
            {
                "lead": F.max("weight").over(window),
                "all_slack": F.sum("slack").over(window),
            }
        )
        .withColumn("is_open", expr("all_slack >= lead"))
        .filter("if(is_open, slack > 0, surplus + all_slack >= lead)")
        .select(
            "wording",
            "keyword",
            "is_open",
            (count("*").over(window) - 1).alias("rivals"),
        )
    )


def _select_top_keywords(word_sets: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the highest-weighted ``keyword`` for each word set that has votes. Ties go to the lowest keyword.

    A common word has a small weight for nearly every keyword. These votes are joined only for the candidates
    whose ranking they can change, which avoids comparing every title with every keyword.
    """
    unresolved, candidate_dfs = word_sets, []
    for threshold in _WEIGHT_THRESHOLDS:
        candidate_dfs.append(written(_prune_candidates(unresolved, votes, threshold)))
        still_unresolved = candidate_dfs[-1].filter("is_open")
        if still_unresolved.isEmpty():
            break
        unresolved = word_sets.join(still_unresolved, "wording", "semi")
    candidates = reduce(DataFrame.union, candidate_dfs).filter("not is_open")

    ambiguous = candidates.filter("rivals > 0").join(word_sets, "wording")
    candidate_words = ambiguous.selectExpr(
        "wording", "keyword", "explode(words) as word"
    )
    candidate_votes = lookup(candidate_words, votes, ["word", "keyword"], "inner")
    exact_scores = candidate_votes.groupBy("wording", "keyword").agg(
        F.sum("weight").alias("weight")
    )
    top_keywords = first_per_key(exact_scores, ["wording"], [-col("weight"), "keyword"])
    return (
        candidates.filter("rivals = 0")
        .select("wording", "keyword")
        .unionByName(top_keywords.drop("weight"))
    )


def predict_keywords(products: DataFrame, votes: DataFrame) -> DataFrame:
    """Add a ``predicted`` column with the highest-weighted keyword, or the most frequent one if no word has votes.

    The result is exact. Titles repeat across many catalogs, so word sets are deduplicated before scoring.
    """
    tokenized = _with_title_words(products).withColumn(
        "wording", unhex(md5(array_join("words", " ")))
    )
    top_keywords = _select_top_keywords(
        written(tokenized.select("wording", "words").distinct()), votes
    )
    fallback_keyword = votes.filter("word is null").select("keyword").scalar()
    predictions = lookup(
        tokenized,
        top_keywords.selectExpr("wording", "keyword as predicted"),
        ["wording"],
    )
    return predictions.select(
        *products.columns, coalesce("predicted", fallback_keyword).alias("predicted")
    )


def keyword_classifier(
    spark: SparkSession, inputs: str, store: str | None = None
) -> DataFrame:
    """Predict a keyword for every product with a title, to categorize those returned by blank searches.

    Labelled products whose id is divisible by 5 are held out. The evaluation metric is accuracy on that set.
    """
    workspace = Workspace(spark, inputs, store)
    products = (
        workspace.read("products")
        .filter("trim(title) != ''")
        .selectExpr(
            "product_row",
            "keyword",
            "(keyword != '' and product_id % 5 = 0) is true as held_out",
            "title",
        )
    )
    votes = workspace.save(
        "keyword_votes",
        fit_vote_weights(products.filter("keyword != '' and not held_out")),
    ).read()
    predictions = workspace.save(
        "keyword_predictions", predict_keywords(products, votes).drop("title")
    ).read()
    metrics = predictions.filter("held_out").selectExpr(
        "count(*) as held_out_products", "avg(int(predicted <=> keyword)) as accuracy"
    )
    workspace.save("keyword_classifier_quality", metrics)
    return predictions
