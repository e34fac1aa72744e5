"""Parsers for the review site's listing and detail pages."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    desc,
    expr,
    get,
    inline,
    lit,
    posexplode,
    regexp_replace,
    translate,
    trim,
)

from martwright.functions.dates import parse_date
from martwright.functions.html import Element, absolute_url, extract_page_records
from martwright.functions.numbers import parse_decimal, parse_integer
from martwright.functions.text import split_distinct, extract_first_match
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import first_per_key
from martwright.runtime import checkpoint, repartition_if_small
from martwright.sources.fetches import REQUEST_KEY, get_current_fetches

SITE_URL = "https://films.example"
FILM_LINK_PATH = "/movie/info/?movie_id="

# The site's Korean labels for detail page metadata and listing card fields, and its count suffix meaning "people".
FACT_LABELS = {
    "rating": "등급",
    "runtime": "시간",
    "genre": "장르",
    "country": "국가",
    "director": "감독",
}
TOTAL_AUDIENCE_LABEL = "누적"
OPEN_DATE_LABEL = "개봉일"
PEOPLE_SUFFIX = "명"

_MOVIE_ID_PATTERN = "movie_id=([0-9]*)"


def get_current_pages(fetches: DataFrame, *feeds: str) -> DataFrame:
    """Return the current page ``body`` for each request in the given feeds."""
    return repartition_if_small(
        get_current_fetches(fetches, *feeds).select(
            *REQUEST_KEY, "fetch_id", "url", "body"
        ),
        "fetch_id",
    )


def extract_listing_cards(
    listing_pages: DataFrame, base_url: str = SITE_URL
) -> DataFrame:
    """Extract one row per ranked film card from the listing pages."""
    schema = "card_no int, rank string, title string, score string, figures array<string>, link string"
    return listing_pages.select(
        "subject",
        "page_key",
        inline(extract_page_records("body", _parse_cards, schema)),
    ).select(
        col("subject").alias("market"),
        "page_key",
        "card_no",
        parse_integer("rank").try_cast("int").alias("chart_rank"),
        "title",
        parse_decimal("score").alias("site_score"),
        _parse_audience_count(
            _extract_labeled_value(f"(?!{TOTAL_AUDIENCE_LABEL}|{OPEN_DATE_LABEL})")
        ).alias("daily_audience"),
        _parse_audience_count(_extract_labeled_value(TOTAL_AUDIENCE_LABEL)).alias(
            "total_audience"
        ),
        parse_date(_extract_labeled_value(OPEN_DATE_LABEL)).alias("open_date"),
        extract_first_match("link", _MOVIE_ID_PATTERN).alias("movie_id"),
        concat(lit(base_url), "link").alias("detail_url"),
    )


def _parse_cards(page: Element) -> Iterator[tuple]:
    for card_no, card in enumerate(page.find_all("div", "list_with_upthumb_item"), 1):
        info_box = next(card.find_all(css_class="etc_info"), None)
        figures = (
            [paragraph.text() for paragraph in info_box.find_all("p")]
            if info_box
            else []
        )
        links = (anchor.attribute("href") for anchor in card.find_all("a"))
        texts = (card.text_of(css_class=name) for name in ("rank", "title", "num"))
        yield card_no, *texts, figures, next(
            (link for link in links if "movie_id=" in link), None
        )


def _extract_labeled_value(label_pattern: str) -> Column:
    """Return the first ``figures`` element that starts with ``label_pattern``, with the label removed."""
    prefix = f"^{label_pattern}[ :]*"
    return regexp_replace(
        get(F.filter("figures", lambda figure: figure.rlike(prefix)), 0), prefix, ""
    )


def _parse_audience_count(raw_count: Column) -> Column:
    return parse_integer(trim(translate(raw_count, f",{PEOPLE_SUFFIX}", "")))


def extract_film_facts(detail_pages: DataFrame) -> DataFrame:
    """Extract one row per ``movie_id`` that has labelled metadata, using the first list item for each label."""
    records = extract_page_records(
        "body", _parse_facts, "at int, label string, fact string"
    )
    facts = detail_pages.select(col("subject").alias("movie_id"), inline(records))
    return facts.groupBy("movie_id").agg(
        *(
            expr(f"min_by(fact, if(label = '{label}', at, NULL)) AS {name}")
            for name, label in FACT_LABELS.items()
        )
    )


def _parse_facts(page: Element) -> Iterator[tuple]:
    for position, heading in enumerate(page.find_all("p", "title")):
        if heading.text() in FACT_LABELS.values() and (
            item := next(heading.ancestors("li"), None)
        ):
            yield position, heading.text(), item.text(without=heading)


def catalog(fetches: DataFrame) -> DataFrame:
    """Return the listing cards enriched with metadata from the film detail pages."""
    cards = extract_listing_cards(get_current_pages(fetches, "film_listing"))
    return lookup_join(
        cards,
        extract_film_facts(get_current_pages(fetches, "film_detail")),
        ["movie_id"],
    )


def count_films_by_genre(films: DataFrame) -> DataFrame:
    """Count distinct films per genre and compute their share of all films that have a genre."""
    genre_counts = checkpoint(
        films.select("movie_id", "genre")
        .distinct()
        .select(posexplode(split_distinct("genre")).alias("position", "genre"))
        .groupBy("genre")
        .agg(
            count("*").alias("film_count"),
            expr("count_if(position = 0) AS named_first"),
        )
    )
    films_with_genre = genre_counts.agg(F.sum("named_first")).scalar()
    return genre_counts.select(
        "genre",
        "film_count",
        (col("film_count") / films_with_genre).alias("film_share"),
    )


def extract_reviews(fetches: DataFrame) -> DataFrame:
    """Extract one row per critic byline from the detail pages, with the review text from its enclosing list item."""
    schema = (
        "review_no int, title string, critic string, critic_score string, review string"
    )
    records = extract_page_records("body", _parse_reviews, schema)
    reviews = get_current_pages(fetches, "film_detail").select(
        col("subject").alias("movie_id"), inline(records)
    )
    return reviews.withColumn("critic_score", parse_decimal("critic_score"))


def _parse_reviews(page: Element) -> Iterator[tuple]:
    """Match each review body to its nearest ancestor list item with a byline, so replies never replace missing reviews."""
    item_by_byline = {
        byline: next(byline.ancestors("li"), None)
        for byline in page.find_all("div", "reviewer")
    }
    title = page.text_of("h1")
    items_with_byline = set(item_by_byline.values())
    body_by_item = {}
    for body in page.find_all(css_class="review"):
        if parent_item := next(
            (item for item in body.ancestors("li") if item in items_with_byline), None
        ):
            body_by_item.setdefault(parent_item, body)
    for review_no, (byline, item) in enumerate(item_by_byline.items(), 1):
        review = body_by_item[item].text() if item in body_by_item else None
        yield review_no, title, byline.text_of(css_class="name"), byline.text_of(
            css_class="num"
        ), review


def compute_score_differences(cards: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the latest listing score, mean critic score and absolute difference for each film in both inputs."""
    scored_cards = cards.select(
        "movie_id", "site_score", "page_key", "market", "card_no"
    ).dropna()
    latest_scores = first_per_key(
        scored_cards, ["movie_id"], [desc("page_key"), "market", "card_no"]
    )
    critic_means = reviews.groupBy("movie_id").agg(
        count("critic_score").alias("critic_count"),
        avg("critic_score").alias("critic_mean"),
    )
    return latest_scores.join(critic_means, "movie_id").selectExpr(
        "movie_id",
        "site_score",
        "critic_count",
        "critic_mean",
        "abs(site_score - critic_mean) AS score_gap",
    )


def extract_film_links(fetches: DataFrame) -> DataFrame:
    """Extract all film page links, numbered in document order, and flag those whose target has been fetched."""
    records = extract_page_records(
        "body", _parse_film_anchors, "link_no int, anchor_text string, href string"
    )
    links = (
        get_current_pages(fetches, "film_listing", "film_detail")
        .select("fetch_id", "url", inline(records))
        .withColumns(
            {
                "movie_id": extract_first_match("href", _MOVIE_ID_PATTERN),
                "absolute_url": absolute_url("href", "url"),
            }
        )
        .drop("url", "href")
    )
    fetched_films = (
        get_current_fetches(fetches, "film_detail")
        .selectExpr("subject AS movie_id", "true AS is_fetched")
        .distinct()
    )
    return lookup_join(links, fetched_films, ["movie_id"]).fillna({"is_fetched": False})


def _parse_film_anchors(page: Element) -> Iterator[tuple]:
    anchors = (
        anchor
        for anchor in page.find_all("a")
        if FILM_LINK_PATH in anchor.attribute("href")
    )
    return (
        (link_no, anchor.text(), anchor.attribute("href"))
        for link_no, anchor in enumerate(anchors, 1)
    )
