"""Test page extraction against a real HTML parser, and review analyses against brute-force implementations."""

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
import pytest

from martwright.plans.films import jobs
from martwright.plans.films.pages import FACT_LABELS
from tests.support import (
    assert_same_rows,
    make_chart_payload,
    make_fetch_record,
    keyed,
    read_published_table,
    read_export,
    rows,
    run_spec_sql,
    write_source,
)


class Node:
    def __init__(
        self, tag: str = "", attributes: tuple = (), parent: "Node | None" = None
    ):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def find(self, selector: str) -> list["Node"]:
        """Return the descendants that match a tag name or ``.class`` selector."""
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                child_selectors = [
                    child.tag,
                    *(f".{name}" for name in child.attributes.get("class", "").split()),
                ]
                matches += [child] * (selector in child_selectors) + child.find(
                    selector
                )
        return matches

    def text(self, selector: str | None = None) -> str | None:
        if selector:
            return next((node.text() for node in self.find(selector)), None)
        fragments = (
            (child.text() or "") if isinstance(child, Node) else child
            for child in self.children
        )
        return " ".join(" ".join(fragments).split()) or None


class PageParser(HTMLParser):
    def __init__(self, markup: str):
        super().__init__()
        self.root = self.open = Node()
        self.feed(markup)

    def handle_starttag(self, tag, attrs):
        self.open.children.append(Node(tag, attrs, self.open))
        if tag not in ("br", "img", "meta"):
            self.open = self.open.children[-1]

    def handle_endtag(self, tag):
        self.open = self.open.parent

    def handle_data(self, data):
        self.open.children.append(data)


@pytest.fixture(scope="module")
def pages(rough_tables) -> pd.DataFrame:
    current_fetches = run_spec_sql(rough_tables, "classified_fetches").query(
        "is_current and feed.str.startswith('film')"
    )
    return current_fetches.assign(
        root=[PageParser(body).root for body in current_fetches.body]
    )


@pytest.fixture(scope="module")
def parsed_reviews(pages) -> list[tuple]:
    return [
        (
            page.subject,
            review_no,
            page.root.text("h1"),
            reviewer.text(".name"),
            score and float(score),
            reviewer.parent.text(".review"),
        )
        for page in pages.query("feed == 'film_detail'").itertuples()
        for review_no, reviewer in enumerate(page.root.find(".reviewer"), 1)
        for score in [reviewer.text(".num")]
    ]


@pytest.fixture(scope="module")
def parsed_cards(pages) -> list[tuple]:
    facts = {
        (page.subject, item.text(".title")): item.text()
        .removeprefix(item.text(".title"))
        .strip()
        or None
        for page in pages.query("feed == 'film_detail'").itertuples()
        for item in reversed(page.root.find("li"))
        if item.text(".title")
    }
    cards = []
    for page in pages.query("feed == 'film_listing'").itertuples():
        for card_no, card in enumerate(page.root.find(".list_with_upthumb_item"), 1):
            daily_audience, total_audience, *release_dates = (
                re.sub(r"[^\d-]", "", p.text())
                for p in card.find(".etc_info")[0].find("p")
            )
            link = next((anchor.attributes["href"] for anchor in card.find("a")), None)
            movie_id, score = link and link.split("=")[1], card.text(".num")
            listing_fields = (
                int(card.text(".rank")),
                card.text(".title"),
                score and float(score),
                int(daily_audience),
                int(total_audience),
            )
            release_date = (
                pd.Timestamp(release_dates[0]).date() if release_dates else None
            )
            details = (facts.get((movie_id, label)) for label in FACT_LABELS.values())
            url = link and f"https://films.example{link}"
            cards.append(
                (
                    page.subject,
                    page.page_key,
                    card_no,
                    *listing_fields,
                    release_date,
                    movie_id,
                    url,
                    *details,
                )
            )
    return cards


@pytest.fixture(scope="module")
def review_terms(rough_tables, parsed_reviews) -> list[tuple]:
    lexicon = dict(run_spec_sql(rough_tables, "content_lexicon").values)
    return [
        (movie_id, score, lexicon[word])
        for movie_id, *_, score, review in parsed_reviews
        for word in re.findall("[가-힣]+|[A-Za-z]+", review or "")
        if word in lexicon
    ]


def test_review_extraction(spark, rough_tables, parsed_reviews, tmp_path):
    assert_same_rows(
        rows(jobs.film_reviews_extract(spark, rough_tables, str(tmp_path))),
        parsed_reviews,
    )
    assert len(read_export(tmp_path, "reviews")) == len(parsed_reviews)
    null_counts = (
        read_export(tmp_path, "reviews_missing_values")
        .set_index("column_name")
        .null_count
    )
    assert null_counts["critic"] == sum(review[3] is None for review in parsed_reviews)


def test_catalog_extraction(spark, rough_tables, parsed_cards, tmp_path):
    assert_same_rows(
        rows(jobs.film_catalog_extract(spark, rough_tables, str(tmp_path))),
        parsed_cards,
    )
    assert len(read_export(tmp_path, "films")) == len(parsed_cards)


def test_genre_counts_deduplicate_films(spark, rough_tables, parsed_cards):
    genres_by_film = {
        card[9]: {genre.strip() for genre in card[13].split(",")} - {""}
        for card in parsed_cards
        if card[13]
    }
    counts = Counter(genre for genres in genres_by_film.values() for genre in genres)
    expected = [
        (genre, count, count / sum(map(bool, genres_by_film.values())))
        for genre, count in counts.items()
    ]
    assert_same_rows(rows(jobs.film_genre_counts(spark, rough_tables)), expected)


def test_listed_scores_are_compared_with_mean_critic_scores(
    spark, rough_tables, parsed_cards, parsed_reviews
):
    oldest_first = sorted(
        parsed_cards, key=lambda card: (-int(card[1]), card[0], card[2]), reverse=True
    )
    listed_scores = {card[9]: card[5] for card in oldest_first if card[5] is not None}
    result = keyed(jobs.film_score_check(spark, rough_tables), "movie_id")
    assert set(result) == set(listed_scores) & {review[0] for review in parsed_reviews}
    for movie_id, row in result.items():
        scores = [
            review[4]
            for review in parsed_reviews
            if review[0] == movie_id and review[4]
        ]
        expected_gap = (
            abs(listed_scores[movie_id] - sum(scores) / len(scores)) if scores else None
        )
        assert (row.critic_count, row.score_gap) == pytest.approx(
            (len(scores), expected_gap)
        )


def test_listings_are_reconciled_with_the_chart(spark, tmp_path):
    def make_card_html(title: str, daily_audience: int) -> str:
        audience_html = f'<div class="etc_info"><p>{daily_audience}명</p><p>누적 : 1,000명</p></div>'
        return f'<div class="list_with_upthumb_item"><p class="title">{title}</p>{audience_html}</div>'

    chart_entries = [("Same", 5), ("Off", 6), ("Twin", 1), ("Twin", 2), ("Unlisted", 9)]
    films = (
        {"movieCd": code, "movieNm": name, "audiCnt": n, "audiAcc": 1000}
        for code, (name, n) in enumerate(chart_entries)
    )
    listing = (
        make_card_html("Same", 5)
        + make_card_html("Off", 7)
        + make_card_html("Twin", 3)
        + make_card_html("Uncharted", 1)
        + make_card_html("Rare", 1)
        + make_card_html("", 1)
    )
    fetches = [
        make_fetch_record(1, "film_listing", listing, page_key="20260101"),
        make_fetch_record(
            2, "daily_chart", make_chart_payload(*films), page_key="20260101"
        ),
        make_fetch_record(
            3,
            "daily_chart",
            make_chart_payload({"movieCd": 1, "movieNm": "Same"}),
            page_key="20260102",
        ),
    ]
    (daily_summary,) = rows(
        jobs.film_source_reconcile(
            spark, write_source(tmp_path, "web_fetches", fetches)
        )
    )
    assert daily_summary[2:] == (5, 4, 3, 1, 1)


def test_missing_field_is_not_filled_from_adjacent_review(spark, tmp_path):
    # The malformed HTML is synthetic test data.
    page = """<h1>A <i>film</i></h1><h1>other</h1><ul>
        <li><div class="reviewer"><span class="num">n/a</span></div>
        <li><p class="review">first</p><div class="reviewer"><b class="name">Kim</b></div>
        <span class="num">3</span></li>
        </ul><div class="reviewer"><span class="num">9</span></div><p class="review">loose</p>"""
    source = write_source(
        tmp_path, "web_fetches", [make_fetch_record(1, "film_detail", page, "7")]
    )
    assert rows(jobs.film_reviews_extract(spark, source)) == [
        ("7", 1, "A film", None, None, None),
        ("7", 2, "A film", "Kim", None, "first"),
        ("7", 3, "A film", None, 9.0, None),
    ]


def test_nested_markup_does_not_truncate_text(spark, tmp_path):
    # The nested HTML edge cases are synthetic test data.
    byline = '<div class="reviewer"><b class="name">Kim</b></div>'
    tags = "<ul><li>acting</li><li>music</ul>"
    expected_by_body = {
        f'<div class="review">good {tags} overall</div>': "good acting music overall",
        f'{tags}<p class="review">after the tags</p>': "after the tags",
        f'<div class="review">start{"<div>" * 100}&starf;{"</div>" * 100}end</div>': "start ★ end",
        f'<ol><li>{byline}<p class="review">a reply</p></li></ol>': None,
    }
    detail_page = f'<ul><li><p class="title">{FACT_LABELS["genre"]}</p><ul><li>Drama,</li><li>War</li></ul></li></ul>'
    detail_page += (
        "<ul>"
        + "".join(f"<li>{byline}{body}</li>" for body in expected_by_body)
        + "</ul>"
    )
    card = '<div class="list_with_upthumb_item"><a href="/movie/info/?movie_id=7">x</a></div>'
    fetches = [
        make_fetch_record(1, "film_detail", detail_page, "7"),
        make_fetch_record(2, "film_listing", card),
    ]
    source = write_source(tmp_path, "web_fetches", fetches)
    result = rows(jobs.film_reviews_extract(spark, source), "review_no", "review")
    assert result == list(enumerate([*expected_by_body.values(), "a reply"], 1))
    assert rows(jobs.film_catalog_extract(spark, source), "genre") == [("Drama, War",)]


def test_link_extraction(spark, tmp_path):
    page = """<a href="/">home</a><!-- <a href="/movie/info/?movie_id=1">no</a> -->
        <a title="href=x" href='/movie/info/?movie_id=7&amp;tab=2'> See <b>it</b></a>
        <a href=http://other.example/movie/info/?movie_id=8><img src="p.png"></a>
        <a href="/movie/info/?movie_id=">?</a>"""
    source = write_source(
        tmp_path,
        "web_fetches",
        [
            make_fetch_record(1, "film_detail", page, "7"),
            make_fetch_record(2, "film_detail", None, "8"),
        ],
    )
    assert rows(jobs.film_page_links(spark, source)) == [
        (
            1,
            1,
            "See it",
            "7",
            "https://films.example/movie/info/?movie_id=7&tab=2",
            True,
        ),
        (1, 2, None, "8", "http://other.example/movie/info/?movie_id=8", False),
        (1, 3, "?", None, "https://films.example/movie/info/?movie_id=", False),
    ]


def test_chart_ingest_keeps_rows_with_unparseable_values_and_records_failed_days(
    spark, tmp_path
):
    films = [
        {"movieCd": "1", "audiCnt": "n/a", "rank": 1},
        {"movieCd": "1", "audiCnt": "5"},
        {"movieCd": ""},
        {},
    ]
    fetches = [
        make_fetch_record(
            1, "daily_chart", make_chart_payload(*films), page_key="20260101"
        ),
        make_fetch_record(
            2, "daily_chart", make_chart_payload(*films), page_key="20260230"
        ),
        make_fetch_record(3, "daily_chart", {"faultInfo": {}}, page_key="20260102"),
    ]
    chart = jobs.boxoffice_daily_ingest(
        spark, write_source(tmp_path, "web_fetches", fetches), str(tmp_path)
    )
    assert rows(chart, "movie_code", "chart_rank", "audience") == [("1", 1, None)]
    assert rows(
        read_published_table(spark, tmp_path, "failed_chart_days"),
        "page_key",
        "bad_payloads",
    ) == [("20260102", 1)]
    assert list(read_export(tmp_path, "daily_chart").chart_date) == ["2026-01-01"]


def test_review_keywords(spark, rough_tables, parsed_reviews, review_terms):
    term_freq = Counter((movie_id, term) for movie_id, _, term in review_terms)
    doc_freq = Counter(term for _, term in term_freq)
    films = {movie_id for movie_id, _ in term_freq}
    expected = []
    for film in films:
        idf = {
            term: 1 + math.log((1 + len(films)) / (1 + doc_freq[term]))
            for movie_id, term in term_freq
            if movie_id == film
        }
        tfidf = {term: term_freq[film, term] * value for term, value in idf.items()}
        top_terms = sorted(tfidf, key=lambda term: (-tfidf[term], term))[:5]
        review_count = sum(
            review[0] == film and review[5] is not None for review in parsed_reviews
        )
        expected.append(
            (
                film,
                review_count,
                " / ".join(top_terms),
                [tfidf[term] / math.hypot(*tfidf.values()) for term in top_terms],
            )
        )
    assert_same_rows(rows(jobs.review_keywords(spark, rough_tables)), expected)


def test_review_term_contrast(spark, rough_tables, review_terms):
    total_counts = Counter(term for *_, term in review_terms)
    high_counts = Counter(
        term for _, score, term in review_terms if score and score >= 8
    )
    low_counts = Counter(
        term for _, score, term in review_terms if score and score <= 6
    )
    expected = []
    for rank, term in enumerate(
        sorted(total_counts, key=lambda term: (-total_counts[term], term)), 1
    ):
        rates = (
            100 * high_counts[term] / high_counts.total(),
            100 * low_counts[term] / low_counts.total(),
        )
        difference = (
            rates[0] - rates[1] if high_counts[term] + low_counts[term] >= 2 else None
        )
        expected.append(
            (
                term,
                total_counts[term],
                rank,
                high_counts[term],
                low_counts[term],
                *rates,
                difference,
            )
        )
    assert_same_rows(rows(jobs.review_term_contrast(spark, rough_tables)), expected)


def test_critic_audience_correlation(spark, rough_tables, parsed_reviews):
    reviews = pd.DataFrame(
        parsed_reviews,
        columns=["movie_id", "review_no", "title", "critic", "score", "review"],
    )
    scores = (
        reviews.groupby(["movie_id", "title"])
        .score.mean()
        .round(9)
        .dropna()
        .reset_index()
    )
    audience_by_film = (
        run_spec_sql(rough_tables, "boxoffice_daily_ingest")
        .groupby(["market", "movie_code", "title"])
        .audience
    )
    result = keyed(jobs.critic_audience_correlation(spark, rough_tables), "market")
    for market, films in (
        audience_by_film.sum(min_count=1).dropna().reset_index().groupby("market")
    ):
        pairs, row = films.merge(scores, on="title"), result[market]
        expected = [
            pairs[["score", "audience"]].corr(method).iloc[0, 1]
            for method in ("pearson", "spearman")
        ]
        assert row[1:4] == (films.title.nunique(), pairs.title.nunique(), len(pairs))
        assert (row.pearson_r, row.spearman_rho) == pytest.approx(expected)
        assert 0 <= row.pearson_p <= 1 and 0 <= row.spearman_p <= 1
