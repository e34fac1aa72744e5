"""Jobs that ingest and analyse the cinema feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from martwright.functions.numbers import round_for_comparison
from martwright.functions.pvalues import correlation_p_value
from martwright.functions.text import extract_all_matches
from martwright.operators.correlation import (
    compute_join_correlations,
    compute_pearson_tests,
)
from martwright.operators.keywords import term_contrast, tfidf_keywords, to_terms
from martwright.operators.profiling import count_nulls
from martwright.plans.films import charts, pages
from martwright.runtime import checkpoint, run_in_parallel, materialize
from martwright.sources.fetches import (
    classify_fetches,
    get_current_fetches,
    get_latest_good_fetches,
)
from martwright.sources.lexicon import content_lexicon
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

HIGH_SCORE_THRESHOLD = 8
LOW_SCORE_THRESHOLD = 6


def boxoffice_daily_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the raw daily charts into a typed table, export it, and record the days that failed."""
    fetches = _read_fetches(spark, source_dir)
    classified_fetches = materialize(
        classify_fetches(fetches.where(col("feed") == charts.CHART_FEED)).drop(
            "body", "payload"
        )
    )
    with Warehouse(spark, output_dir).release() as release:
        chart, _ = release.write_all(
            daily_chart=charts.parse_chart_rows(
                get_latest_good_fetches(classified_fetches)
            ).drop("fetch_id"),
            failed_chart_days=charts.find_failed_days(classified_fetches),
        )
        release.export_csv(daily_chart=chart)
    return chart


def film_catalog_extract(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the ranked film cards from the listing pages and enrich them with detail page metadata."""
    films = checkpoint(pages.catalog(_read_fetches(spark, source_dir)))
    Warehouse(spark, output_dir).export_csv(
        films=films, films_missing_values=count_nulls(films)
    )
    return films


def film_reviews_extract(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all critic reviews from the fetched film pages."""
    reviews = checkpoint(pages.extract_reviews(_read_fetches(spark, source_dir)))
    Warehouse(spark, output_dir).export_csv(
        reviews=reviews, reviews_missing_values=count_nulls(reviews)
    )
    return reviews


def film_page_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract film page links from all fetched HTML to identify the pages that still need to be crawled."""
    return pages.extract_film_links(_read_fetches(spark, source_dir))


def film_genre_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the listed films per genre."""
    return pages.count_films_by_genre(pages.catalog(_read_fetches(spark, source_dir)))


def film_source_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the review site's listings with the chart feed, reporting title overlap and audience mismatches."""
    fetches = _read_fetches(spark, source_dir)
    return charts.reconcile_listings(
        pages.extract_listing_cards(pages.get_current_pages(fetches, "film_listing")),
        _build_chart(fetches),
    )


def film_score_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each film's latest listing score with the mean critic score on its detail page."""
    fetches = _read_fetches(spark, source_dir)
    return pages.compute_score_differences(
        pages.extract_listing_cards(pages.get_current_pages(fetches, "film_listing")),
        pages.extract_reviews(fetches),
    )


def critic_audience_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join reviewed films to chart films on title and test the correlation between score and audience per market."""
    fetches = _read_fetches(spark, source_dir)
    scores = (
        pages.extract_reviews(fetches)
        .groupBy("movie_id", "title")
        .agg(round_for_comparison(avg("critic_score")).alias("value"))
    )
    audiences = (
        _build_chart(fetches)
        .groupBy("market", "movie_code", "title")
        .agg(F.sum("audience").alias("value"))
    )
    scores, audiences = run_in_parallel(
        spark, [lambda: checkpoint(scores), lambda: checkpoint(audiences)]
    )

    markets = audiences.groupBy("market").agg(
        expr("count(DISTINCT nvl2(value, title, NULL)) AS chart_titles")
    )
    correlations = markets.join(
        compute_join_correlations(scores, audiences, "title", ["market"]),
        "market",
        "left",
    )
    return correlations.fillna(0, ["common_keys", "pair_count"]).select(
        "market",
        "chart_titles",
        col("common_keys").alias("common_titles"),
        "pair_count",
        expr("if(pair_count >= 3, pearson_r, NULL) AS pearson_r"),
        correlation_p_value("pearson_r", "pair_count").alias("pearson_p"),
        expr("if(pair_count >= 3, spearman_rho, NULL) AS spearman_rho"),
        correlation_p_value("spearman_rho", "pair_count").alias("spearman_p"),
    )


def film_exposure_efficiency(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute audience per day, show and screen, and write daily audience correlations with shows and screens."""
    chart = checkpoint(_build_chart(_read_fetches(spark, source_dir)))
    correlations = compute_pearson_tests(
        chart, "audience", ["shows", "screens"], ["market"]
    )
    warehouse = Warehouse(spark, output_dir)
    efficiency, _ = run_in_parallel(
        spark,
        [
            lambda: charts.compute_exposure_efficiency(chart),
            lambda: warehouse.write("exposure_correlations", correlations),
        ],
    )
    return efficiency


def weekend_effect(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare weekend and weekday demand over each market's trailing 14-day and 365-day windows."""
    daily_measures = checkpoint(
        charts.compute_daily_measures(_build_chart(_read_fetches(spark, source_dir)))
    )
    Warehouse(spark, output_dir).write(
        "weekday_means", charts.compute_weekday_means(daily_measures)
    )
    return charts.compare_weekend_to_weekday(daily_measures)


def boxoffice_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each market's mean audience, shows and audience per show by day of the week."""
    return charts.compute_weekday_means(
        charts.compute_daily_measures(_build_chart(_read_fetches(spark, source_dir)))
    )


def review_keywords(
    spark: SparkSession, source_dir: str, keywords: int = 5
) -> DataFrame:
    """Extract the top TF-IDF keywords from each film's reviews."""
    reviews, terms = _load_review_terms(spark, source_dir)
    review_counts = reviews.groupBy("movie_id").agg(
        count("review").alias("review_count")
    )
    return review_counts.join(
        tfidf_keywords(terms, "movie_id", keywords), "movie_id"
    ).selectExpr(
        "movie_id",
        "review_count",
        "array_join(terms, ' / ') AS top_keywords",
        "weights AS top_weights",
    )


def review_term_contrast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank review terms by frequency and compare their use in high- and low-scoring reviews."""
    _, terms = _load_review_terms(spark, source_dir)
    return term_contrast(
        terms,
        high=f"critic_score >= {HIGH_SCORE_THRESHOLD}",
        low=f"critic_score <= {LOW_SCORE_THRESHOLD}",
    )


def _read_fetches(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "web_fetches")


def _build_chart(fetches: DataFrame) -> DataFrame:
    return charts.parse_chart_rows(
        get_current_fetches(fetches, charts.CHART_FEED)
    ).drop("fetch_id")


def _load_review_terms(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the reviews and a DataFrame with one row per content word in each review."""
    fetches = _read_fetches(spark, source_dir)
    reviews, lexicon = run_in_parallel(
        spark,
        [
            lambda: checkpoint(pages.extract_reviews(fetches)),
            lambda: content_lexicon(fetches),
        ],
    )
    words = extract_all_matches("review", "[가-힣]+|[A-Za-z]+").alias("words")
    return reviews, to_terms(
        reviews.select("movie_id", "review_no", "critic_score", words), "words", lexicon
    )
