"""Reference SQL for the questions and loads, for DuckDB over the raw tables.

Each constant is one self-contained query over the raw tables registered as
views ``film_catalog``, ``genre_listing`` and ``review_pages``.  The SQL is
written independently of the Spark plans (integer arithmetic for exact
means, HUGEINT fixed point for means of means) and serves as a second
statement of what each job returns; the tests compare the two.  Jobs that
parse HTML or estimate have no SQL form and no constant here.
"""

from __future__ import annotations

# Unicode white space, as in marquee.functions.parse (RE2 syntax).
_WS = r"[\s\x0B\p{Z}\x1c-\x1f\x85]"


def _number(c: str) -> str:
    return f"TRY_CAST(TRIM({c}) AS DECIMAL(38,10))"


def _year(c: str) -> str:
    return f"TRY_CAST(TRUNC({_number(c)}) AS INTEGER)"


def _rating(c: str) -> str:
    return f"CAST(ROUND({_number(c)}, 1) AS DOUBLE)"


def _whole(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(TRIM({c}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(TRIM({c}) AS BIGINT) END")


def _list(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(TRIM({c}), '(?s)\\[.*\\]') THEN "
            f"list_transform(regexp_extract_all({c}, '''[^'']*''|\"[^\"]*\"'), "
            f"lambda x: substring(x, 2, length(x) - 2)) END")


def _genres(c: str) -> str:
    strip = f"regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')"
    return (f"list_filter(list_transform(string_split({c}, ';'), lambda x: {strip}), "
            f"lambda x: x <> '')")


def _run_length(c: str, both: bool) -> str:
    h = f"TRY_CAST(regexp_extract({c}, '(\\d+)\\s*h', 1) AS INTEGER)"
    m = f"TRY_CAST(regexp_extract({c}, '(\\d+)\\s*min', 1) AS INTEGER)"
    if both:
        return f"({h} * 60 + {m})"
    return (f"CASE WHEN {h} IS NOT NULL OR {m} IS NOT NULL "
            f"THEN coalesce({h}, 0) * 60 + coalesce({m}, 0) END")


def _tenths(c: str) -> str:
    return f"CAST(ROUND({c} * 10) AS BIGINT)"


def _round_ratio(num: str, den: str, mode: str) -> str:
    """Integer num / den rounded to a whole number (half_up or half_even)."""
    m = f"abs(CAST({num} AS HUGEINT))"
    d = f"CAST({den} AS HUGEINT)"
    q = f"({m} // {d})"
    r2 = f"(({m} % {d}) * 2)"
    up = f"({r2} >= {d})" if mode == "half_up" else f"({r2} > {d} OR ({r2} = {d} AND {q} % 2 = 1))"
    return (f"(CASE WHEN {d} > 0 THEN sign(CAST({num} AS BIGINT)) * "
            f"({q} + CASE WHEN {up} THEN 1 ELSE 0 END) END)")


def _mean_tenths(total: str, count: str, mode: str) -> str:
    return f"(CAST({_round_ratio(total, count, mode)} AS DOUBLE) / 10.0)"


_E18 = "1000000000000000000"


def _inner_mean(total: str, count: str) -> str:
    """A per-group mean as HUGEINT millionths of millionths of millionths."""
    return f"(CASE WHEN {count} > 0 THEN (CAST({total} AS HUGEINT) * {_E18}) // {count} END)"


def _round_outer_mean(total: str, count: str, mode: str) -> str:
    """Rounded mean of inner means (their HUGEINT sum and count), as a one-decimal double."""
    mean = f"(CAST({total} AS HUGEINT) // {count})"
    whole = f"({mean} // {_E18})"
    frac = f"({mean} % {_E18})"
    half = "500000000000000000"
    tie_up = "1" if mode == "half_up" else f"CASE WHEN {whole} % 2 = 1 THEN 1 ELSE 0 END"
    return (f"(CASE WHEN {count} > 0 THEN CAST({whole} + CASE "
            f"WHEN {frac} > {half} + 1000 THEN 1 WHEN {frac} < {half} - 1000 THEN 0 "
            f"ELSE {tie_up} END AS DOUBLE) / 10.0 END)")


def _half_even_double(c: str) -> str:
    """A double rounded half-even to one decimal, from its shortest decimal text."""
    d = f"CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,17))"
    whole = f"floor({d} * 10)"
    frac = f"({d} * 10 - {whole})"
    return (f"(CAST({whole} + CASE WHEN {frac} > 0.5 THEN 1 WHEN {frac} < 0.5 THEN 0 "
            f"WHEN CAST({whole} AS HUGEINT) % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 10.0)")


def _half_up_double(c: str) -> str:
    return f"CAST(ROUND(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,17)), 1) AS DOUBLE)"


_CATALOG_ROWS = f"""
catalog_rows AS (
  SELECT * FROM (
    SELECT title, {_year('year')} AS year, certificate, {_list('genre')} AS genre,
           {_rating('rating')} AS rating, CAST({_number('metascore')} AS DOUBLE) AS metascore,
           description, {_list('director')} AS director, {_list('stars')} AS stars,
           {_whole('votes')} AS votes, CAST({_number('gross')} AS DOUBLE) AS gross
    FROM film_catalog) p
  WHERE title IS NOT NULL AND year IS NOT NULL
),
catalog AS (SELECT DISTINCT * FROM catalog_rows)"""


def _listing_rows(name: str, both: bool) -> str:
    return f"""
{name}_rows AS (
  SELECT * FROM (
    SELECT name AS title, {_year('year')} AS year, movie_rated,
           {_run_length('run_length', both)} AS run_length, {_genres('genres')} AS genre,
           release_date, {_rating('rating')} AS rating, {_whole('num_raters')} AS num_raters,
           {_whole('num_reviews')} AS num_reviews, review_url
    FROM genre_listing) p
  WHERE title IS NOT NULL AND year IS NOT NULL
),
{name} AS (SELECT DISTINCT * FROM {name}_rows)"""


_POOLED = """
pooled AS (
  SELECT title, year, certificate, genre, rating, metascore, description, director, stars,
         votes, gross, NULL::VARCHAR AS movie_rated, NULL::INTEGER AS run_length,
         NULL::VARCHAR AS release_date, NULL::BIGINT AS num_raters, NULL::BIGINT AS num_reviews,
         NULL::VARCHAR AS review_url, 'catalog' AS source
  FROM catalog
  UNION ALL
  SELECT title, year, NULL, genre, rating, NULL, NULL, NULL, NULL, NULL, NULL, movie_rated,
         run_length, release_date, num_raters, num_reviews, review_url, 'listing'
  FROM listing
)"""

_FILM_RATINGS = f"""
film_ratings AS (
  SELECT title, year, {_mean_tenths('s', 'n', 'half_even')} AS rating,
         CASE WHEN n > 0 THEN s / (n * 10.0) END AS rating_mean
  FROM (SELECT title, year, sum({_tenths('rating')}) AS s, count(rating) AS n
        FROM pooled GROUP BY title, year) a
)"""

_FILM_RATINGS_PS = f"""
film_ratings_ps AS (
  SELECT title, year,
         CAST(coalesce({_round_ratio('a + b', '2', 'half_up')}, a, b) AS DOUBLE) / 10.0 AS rating
  FROM (SELECT DISTINCT title, year, {_tenths('rating')} AS a FROM catalog) c
  FULL OUTER JOIN (SELECT DISTINCT title, year, {_tenths('rating')} AS b FROM listing) l
  USING (title, year)
)"""

_FILM_VOTES = """
film_votes AS (
  SELECT title, year, greatest(max(votes), max(num_raters)) AS votes
  FROM pooled GROUP BY title, year
)"""

_FILM_VOTES_PS = """
film_votes_ps AS (
  SELECT title, year, greatest(v, m) AS votes
  FROM (SELECT DISTINCT title, year, votes AS v FROM catalog) c
  FULL OUTER JOIN (
    SELECT title, year,
           CASE WHEN count(num_raters) > 0 THEN
             CAST(sign(sum(num_raters)) * (abs(sum(num_raters)) // count(num_raters)) AS BIGINT)
           END AS m
    FROM listing GROUP BY title, year) l
  USING (title, year)
)"""

_LISTING_ONLY = """
listing_only AS (
  SELECT * FROM listing l
  WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.title = l.title AND c.year = l.year)
)"""

_BASE = ",".join([
    _CATALOG_ROWS,
    _listing_rows("listing", both=False),
    _listing_rows("listing_ps", both=True),
    _POOLED, _FILM_RATINGS, _FILM_RATINGS_PS, _FILM_VOTES, _FILM_VOTES_PS, _LISTING_ONLY,
])


def _q(body: str, ctes: str = "") -> str:
    extra = f",{ctes}" if ctes else ""
    return f"WITH {_BASE}{extra}\n{body.strip()}\n"


_CATALOG_COLS = ("title, year, certificate, genre, rating, metascore, description, "
                 "director, stars, votes, gross")
_LISTING_COLS = ("title, year, movie_rated, run_length, genre, release_date, rating, "
                 "num_raters, num_reviews, review_url")

CATALOG_LOAD_SQL = _q(f"SELECT {_CATALOG_COLS} FROM catalog")
LISTING_LOAD_SQL = _q(f"SELECT {_LISTING_COLS} FROM listing")
LISTING_LOAD_PER_SOURCE_SQL = _q(f"SELECT {_LISTING_COLS} FROM listing_ps")
POOLED_LOAD_SQL = _q("SELECT * FROM pooled")

CATALOG_DUPLICATE_GROUPS_SQL = _q(f"""
SELECT {_CATALOG_COLS}, count(*) AS copies FROM catalog_rows
GROUP BY ALL HAVING count(*) > 1""")

LISTING_DUPLICATE_GROUPS_SQL = _q(f"""
SELECT {_LISTING_COLS}, count(*) AS copies FROM listing_rows
GROUP BY ALL HAVING count(*) > 1""")

CATALOG_CSV_EXPORT_SQL = _q("""
SELECT title, year, certificate, array_to_string(genre, ',') AS genre, rating, metascore,
       description, array_to_string(director, ',') AS director,
       array_to_string(stars, ',') AS stars, votes, gross
FROM catalog""")

FILM_RATINGS_SQL = _q("SELECT title, year, rating, rating_mean FROM film_ratings")
FILM_RATINGS_PER_SOURCE_SQL = _q("SELECT title, year, rating FROM film_ratings_ps")
FILM_VOTES_SQL = _q("SELECT title, year, votes FROM film_votes")
FILM_VOTES_PER_SOURCE_SQL = _q("SELECT title, year, votes FROM film_votes_ps")

ACTOR_FILM_COUNTS_SQL = _q("""
SELECT actor, count(*) AS film_count FROM (SELECT unnest(stars) AS actor FROM catalog) s
GROUP BY actor""")

COMMON_FILMS_SQL = _q("""
SELECT DISTINCT c.title, c.year FROM catalog c JOIN listing l USING (title, year)""")

ALL_FILMS_SQL = _q("SELECT title, year FROM catalog UNION SELECT title, year FROM listing")

LISTING_ONLY_FILMS_SQL = _q(f"SELECT {_LISTING_COLS} FROM listing_only")

FILM_SUMMARY_SQL = _q(f"""
SELECT title, year,
       bool_or(source = 'catalog') AS in_catalog,
       bool_or(source = 'listing') AS in_listing,
       {_mean_tenths(f"sum({_tenths('rating')})", "count(rating)", "half_even")} AS rating,
       greatest(max(votes), max(num_raters)) AS votes,
       count(*) FILTER (WHERE source = 'listing') AS listing_rows,
       {_mean_tenths("sum(run_length) * 10", "count(run_length)", "half_even")} AS run_length,
       coalesce(list_sort(list_distinct(flatten(list(genre) FILTER (WHERE genre IS NOT NULL)))),
                []::VARCHAR[]) AS genres
FROM pooled GROUP BY title, year""")

LISTING_SNAPSHOT_CONFLICTS_SQL = _q("""
SELECT title, year, count(*) AS rows,
       count(DISTINCT num_raters) AS num_raters_values, count(DISTINCT genre) AS genre_values,
       count(DISTINCT num_reviews) AS num_reviews_values, count(DISTINCT rating) AS rating_values
FROM listing GROUP BY title, year HAVING count(*) > 1""")

FILMS_PER_GENRE_SQL = _q("""
SELECT genre, count(*) AS film_count
FROM (SELECT DISTINCT title, year, unnest(genre) AS genre FROM pooled) g
GROUP BY genre""")

FILMS_PER_GENRE_PER_SOURCE_SQL = _q("""
SELECT genre, count(*) AS film_count
FROM (SELECT unnest(list_distinct(genre)) AS genre FROM catalog
      UNION ALL SELECT unnest(list_distinct(genre)) FROM listing_only) g
WHERE genre IN (SELECT unnest(genre) FROM catalog)
GROUP BY genre""")

GENRE_MEAN_RATING_SQL = _q(f"""
SELECT genre, {_round_outer_mean('sum(m)', 'count(m)', 'half_even')} AS rating
FROM (
  SELECT title, year, genre, {_inner_mean('sum(t)', 'count(t)')} AS m
  FROM (SELECT title, year, unnest(list_distinct(genre)) AS genre, {_tenths('rating')} AS t
        FROM pooled) o
  GROUP BY title, year, genre) f
GROUP BY genre""")

GENRE_MEAN_RATING_PER_SOURCE_SQL = _q(f"""
SELECT genre, {_mean_tenths('sum(t)', 'count(t)', 'half_up')} AS rating, count(*) AS film_count
FROM (SELECT unnest(genre) AS genre, {_tenths('rating')} AS t FROM catalog
      UNION ALL SELECT unnest(genre), {_tenths('rating')} FROM listing_only) o
GROUP BY genre""")

MEAN_RUNTIME_SQL = _q(f"""
SELECT {_mean_tenths('sum(run_length) * 10', 'count(run_length)', 'half_even')} AS run_length
FROM listing""")

MEAN_RUNTIME_PER_SOURCE_SQL = _q(f"""
SELECT {_mean_tenths('sum(run_length) * 10', 'count(run_length)', 'half_up')} AS run_length
FROM listing_ps""")

GENRE_MEAN_RUNTIME_SQL = _q(f"""
SELECT genre, {_round_outer_mean('sum(m)', 'count(m)', 'half_even')} AS run_length
FROM (
  SELECT title, year, genre, {_inner_mean('sum(run_length) * 10', 'count(run_length)')} AS m
  FROM (SELECT title, year, unnest(list_distinct(genre)) AS genre, run_length FROM listing) o
  GROUP BY title, year, genre) f
GROUP BY genre
ORDER BY run_length DESC NULLS LAST, genre""")

GENRE_MEAN_RUNTIME_PER_SOURCE_SQL = _q(f"""
SELECT genre, run_length FROM (
  SELECT genre, {_mean_tenths('sum(run_length) * 10', 'count(run_length)', 'half_up')} AS run_length,
         CASE WHEN count(run_length) > 0 THEN sum(run_length) / CAST(count(run_length) AS DOUBLE) END AS m
  FROM (SELECT unnest(genre) AS genre, run_length FROM listing_ps) o
  GROUP BY genre)
ORDER BY m DESC NULLS LAST, genre""")

TOP_RATED_SQL = _q("""
SELECT title, year, rating FROM film_ratings WHERE rating IS NOT NULL
ORDER BY rating DESC, title, year LIMIT 10""")

TOP_RATED_PER_SOURCE_SQL = _q("""
SELECT title, year, rating FROM film_ratings_ps WHERE rating IS NOT NULL
ORDER BY rating DESC, title, year LIMIT 10""")

BOTTOM_RATED_SQL = _q("""
SELECT title, year, rating FROM film_ratings WHERE rating IS NOT NULL
ORDER BY rating, title, year LIMIT 10""")

BOTTOM_RATED_PER_SOURCE_SQL = _q("""
SELECT title, year, rating FROM film_ratings_ps WHERE rating IS NOT NULL
ORDER BY rating, title, year LIMIT 10""")

MOST_VOTED_SQL = _q("""
SELECT title, year, votes FROM film_votes WHERE votes IS NOT NULL
ORDER BY votes DESC, title, year LIMIT 1""")

MOST_VOTED_PER_SOURCE_SQL = _q("""
SELECT title, year, votes FROM film_votes_ps WHERE votes IS NOT NULL
ORDER BY votes DESC, title, year LIMIT 1""")

MOST_VOTED_WITH_TIES_SQL = _q("""
SELECT title, year, votes FROM film_votes_ps
WHERE votes = (SELECT max(votes) FROM film_votes_ps)""")

MOST_REVIEWED_SQL = _q("""
SELECT title, year, avg(num_reviews) AS num_reviews FROM listing
GROUP BY title, year HAVING count(num_reviews) > 0
ORDER BY num_reviews DESC, title, year LIMIT 1""")

WEIGHTED_RATING_SQL = _q(f"""
SELECT title, year, {_half_even_double('round(r.rating_mean * log10(v.votes), 12)')} AS weighted_rating,
       r.rating_mean AS rating, v.votes
FROM film_ratings r JOIN film_votes v USING (title, year)
WHERE r.rating_mean IS NOT NULL AND v.votes > 0
ORDER BY weighted_rating DESC, rating DESC, title, year LIMIT 10""")

WEIGHTED_RATING_PER_SOURCE_SQL = _q(f"""
SELECT title, year, {_half_up_double('round(r.rating * log10(v.votes), 12)')} AS weighted_rating,
       r.rating, v.votes
FROM film_ratings_ps r JOIN film_votes_ps v USING (title, year)
WHERE r.rating IS NOT NULL AND v.votes > 0
ORDER BY weighted_rating DESC, title, year, rating, votes LIMIT 10""")


def _top_per_decade(source: str, where: str = "") -> str:
    return f"""
SELECT decade, title, year, rating FROM (
  SELECT CAST(year - (year % 10 + 10) % 10 AS INTEGER) AS decade, title, year, rating,
         row_number() OVER (PARTITION BY year - (year % 10 + 10) % 10
                            ORDER BY rating DESC, title, year) AS rn
  FROM {source} WHERE rating IS NOT NULL {where}) r
WHERE rn <= 5"""


TOP_PER_DECADE_SQL = _q(_top_per_decade("film_ratings") + "\nORDER BY decade, rating DESC, title, year")
TOP_PER_DECADE_PER_SOURCE_SQL = _q(_top_per_decade("film_ratings_ps"))
TOP_PER_DECADE_RANGE_SQL = _q(_top_per_decade("film_ratings_ps", "AND year >= 1910 AND year < 2030"))

_DECADE = "CAST(year - (year % 10 + 10) % 10 AS INTEGER)"

DECADE_MAX_RATING_SQL = _q(f"""
SELECT {_DECADE} AS decade, max(rating) AS rating FROM film_ratings GROUP BY 1 ORDER BY 1""")

DECADE_MAX_RATING_PER_SOURCE_SQL = _q(f"""
SELECT {_DECADE} AS decade, max(rating) AS rating FROM film_ratings_ps GROUP BY 1
ORDER BY rating DESC NULLS LAST, decade""")

DECADE_MEAN_RATING_SQL = _q(f"""
SELECT {_DECADE} AS decade,
       {_mean_tenths(f"sum({_tenths('rating')})", 'count(rating)', 'half_even')} AS rating
FROM film_ratings GROUP BY 1 ORDER BY 1""")

DECADE_MEAN_RATING_PER_SOURCE_SQL = _q(f"""
SELECT {_DECADE} AS decade,
       {_mean_tenths(f"sum({_tenths('rating')})", 'count(rating)', 'half_up')} AS rating
FROM film_ratings_ps GROUP BY 1 ORDER BY rating DESC NULLS LAST, decade""")

TOP_ACTORS_SQL = _q("""
SELECT actor, count(*) AS film_count FROM (SELECT unnest(stars) AS actor FROM catalog) s
GROUP BY actor ORDER BY film_count DESC, actor LIMIT 10""")

TOP_FILM_ACTORS_SQL = _q("""
SELECT p.title, p.actor, p.rating, c.film_count FROM per_actor p JOIN counts c USING (actor)
ORDER BY film_count DESC, title, actor, rating LIMIT 10""", """
best AS (
  SELECT title, year, rating, stars FROM catalog
  WHERE rating IS NOT NULL AND len(stars) > 0
  ORDER BY rating DESC, title, year, array_to_string(stars, ', ') LIMIT 10),
cast_rows AS (SELECT title, year, rating, unnest(stars) AS actor FROM best),
per_actor AS (
  SELECT actor, title, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY actor ORDER BY rating DESC, title, year) AS rn
    FROM cast_rows) x WHERE rn = 1),
counts AS (SELECT actor, count(*) AS film_count
           FROM (SELECT unnest(stars) AS actor FROM catalog) s GROUP BY actor)""")

TOP_FILM_ACTORS_PER_SOURCE_SQL = _q("""
SELECT t.title, s.actor, t.rating, c.film_count
FROM (SELECT title, year, rating FROM film_ratings_ps WHERE rating IS NOT NULL
      ORDER BY rating DESC, title, year LIMIT 10) t
JOIN (SELECT title, year, unnest(stars) AS actor FROM catalog) s USING (title, year)
JOIN (SELECT actor, count(*) AS film_count
      FROM (SELECT unnest(stars) AS actor FROM catalog) a GROUP BY actor) c USING (actor)
ORDER BY film_count DESC, title, actor, rating LIMIT 10""")

DIRECTOR_ACTOR_PAIRS_SQL = _q("""
SELECT director, actor, count(*) AS film_count
FROM (SELECT director[1] AS director, unnest(stars) AS actor FROM catalog WHERE len(director) > 0) p
WHERE actor <> director
GROUP BY director, actor ORDER BY film_count DESC, director, actor LIMIT 10""")

_PICKS = """
picks AS (
  SELECT * FROM (
    SELECT * FROM (SELECT DISTINCT title, year, rating, review_url FROM listing
                   WHERE rating IS NOT NULL) ORDER BY rating DESC, title, year, review_url LIMIT 10)
  UNION
  SELECT * FROM (
    SELECT * FROM (SELECT DISTINCT title, year, rating, review_url FROM listing
                   WHERE rating IS NOT NULL) ORDER BY rating, title, year, review_url LIMIT 10)
)"""

_ROW_COUNTS = """
SELECT 'film_catalog' AS stage, count(*) AS row_count FROM film_catalog
UNION ALL SELECT 'catalog', count(*) FROM catalog
UNION ALL SELECT 'genre_listing', count(*) FROM genre_listing
UNION ALL SELECT 'listing', count(*) FROM listing
UNION ALL SELECT 'pooled', count(*) FROM pooled
UNION ALL SELECT 'review_pages', count(*) FROM review_pages
UNION ALL SELECT 'reviews', count(*) FROM picks"""

LOAD_ROW_COUNTS_SQL = _q(_ROW_COUNTS, _PICKS)
FULL_RELOAD_SQL = LOAD_ROW_COUNTS_SQL

REVIEW_PAGE_LOOKUP_SQL = _q("""
SELECT u.review_url, c.fetch_id IS NOT NULL AS fetch_ok, c.fetch_id, c.fetched_at,
       coalesce(a.attempts, 0) AS attempts
FROM (SELECT DISTINCT review_url FROM listing) u
LEFT JOIN (SELECT url, fetch_id, fetched_at FROM (
             SELECT url, fetch_id, fetched_at,
                    row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
             FROM review_pages WHERE status = 200) x WHERE rn = 1) c ON c.url = u.review_url
LEFT JOIN (SELECT url, count(*) AS attempts FROM review_pages GROUP BY url) a
       ON a.url = u.review_url""")

DIRECTOR_FILM_STATS_SQL = _q(f"""
SELECT director, count(*) AS films,
       {_mean_tenths(f"sum({_tenths('r.rating')})", 'count(r.rating)', 'half_even')} AS rating,
       sum(v.votes) AS votes
FROM (SELECT DISTINCT director[1] AS director, title, year FROM catalog WHERE len(director) > 0) d
JOIN film_ratings r USING (title, year)
JOIN film_votes v USING (title, year)
GROUP BY director""")

GENRE_DECADE_COUNTS_SQL = _q("""
SELECT CAST(year - (year % 10 + 10) % 10 AS INTEGER) AS decade, genre, count(*) AS film_count
FROM (SELECT DISTINCT title, year, unnest(genre) AS genre FROM pooled) g
GROUP BY 1, 2""")

GENRE_PAIR_COUNTS_SQL = _q("""
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS film_count
FROM (SELECT DISTINCT title, year, unnest(genre) AS genre FROM pooled) a
JOIN (SELECT DISTINCT title, year, unnest(genre) AS genre FROM pooled) b
  ON a.title = b.title AND a.year = b.year AND a.genre < b.genre
GROUP BY 1, 2""")

REVIEW_FETCH_HEALTH_SQL = """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, status, count(*) AS attempts
FROM review_pages GROUP BY ALL
"""

# Query name -> reference SQL, for the jobs whose result SQL can state.
FILM_RATING_HISTORY_SQL = f"""
SELECT title, year, CAST(row_number() OVER w AS INTEGER) AS snapshot_no, scraped_at, rating,
       num_raters, num_raters - lag(num_raters) OVER w AS raters_gained
FROM (SELECT DISTINCT name AS title, {_year('year')} AS year, scraped_at,
             {_rating('rating')} AS rating, {_whole('num_raters')} AS num_raters
      FROM genre_listing) s
WHERE title IS NOT NULL AND year IS NOT NULL
WINDOW w AS (PARTITION BY title, year
             ORDER BY scraped_at NULLS FIRST, num_raters NULLS FIRST, rating NULLS FIRST)"""


# Every character with the Unicode property White_Space.
_ANY_SPACE = r"[\x09-\x0D\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

NEAR_TITLE_MATCHES_SQL = _q(f"""
SELECT DISTINCT l.title AS listing_title, c.title AS catalog_title, l.year
FROM listing l JOIN catalog c
  ON c.year = l.year AND regexp_replace(lower(c.title), '{_ANY_SPACE}', '', 'g')
                       = regexp_replace(lower(l.title), '{_ANY_SPACE}', '', 'g')
WHERE (l.title, l.year) NOT IN (SELECT (title, year) FROM catalog)""")

REVIEW_REFETCH_QUEUE_SQL = f"""
SELECT * FROM (
  SELECT l.url AS review_url, f.fetched AS last_fetched_at, max(l.n) AS num_reviews,
         CASE WHEN f.fetched IS NOT NULL THEN
           coalesce(max(l.n) FILTER (l.at <= f.fetched), min(l.n) FILTER (l.at > f.fetched)) END AS reviews_at_fetch
  FROM (SELECT review_url AS url, scraped_at AS at, {_whole('num_reviews')} AS n FROM genre_listing
        WHERE name IS NOT NULL AND {_year('year')} IS NOT NULL) l
  LEFT JOIN (SELECT url, max(fetched_at) AS fetched FROM review_pages WHERE status = 200 GROUP BY url) f
    ON f.url = l.url
  GROUP BY l.url, f.fetched) q
WHERE last_fetched_at IS NULL OR num_reviews > reviews_at_fetch"""


LISTING_DAILY_MERGE_SQL = f"""
WITH seen AS (
  SELECT * FROM (
    SELECT name AS title, {_year('year')} AS year, movie_rated, {_run_length('run_length', False)} AS run_length,
           {_genres('genres')} AS genre, release_date, {_rating('rating')} AS rating, {_whole('num_raters')} AS num_raters,
           {_whole('num_reviews')} AS num_reviews, review_url, CAST(scraped_at AS DATE) AS day
    FROM genre_listing) p
  WHERE title IS NOT NULL AND year IS NOT NULL AND day IS NOT NULL),
first_rows AS (SELECT * EXCLUDE (day), min(day) AS day FROM seen GROUP BY ALL),
film_days AS (SELECT title, year, day, min(day) OVER (PARTITION BY title, year) AS first FROM (SELECT DISTINCT title, year, day FROM seen) d),
judged AS (
  SELECT day, first = day AS is_new,
         (SELECT count(*) FROM first_rows r WHERE (r.title, r.year, r.day) = (f.title, f.year, f.day)) AS n
  FROM film_days f)
SELECT day AS scrape_date, count(*) FILTER (is_new) AS new_films, count(*) FILTER (NOT is_new AND n > 0) AS changed_films,
       count(*) FILTER (NOT is_new AND n = 0) AS unchanged_films, CAST(sum(n) AS BIGINT) AS new_rows
FROM judged GROUP BY day"""

TRENDING_FILMS_SQL = f"""
WITH seen AS (
  SELECT name AS title, {_year('year')} AS year, {_whole('num_raters')} AS n,
         CAST(date_trunc('week', scraped_at) AS DATE) AS week_start
  FROM genre_listing),
usable AS (SELECT * FROM seen WHERE title IS NOT NULL AND year IS NOT NULL AND n IS NOT NULL AND week_start IS NOT NULL),
gains AS (
  SELECT w.week_start, title, year,
         (SELECT max(n) FROM usable u WHERE (u.title, u.year) = (w.title, w.year) AND u.week_start <= w.week_start)
       - (SELECT max(n) FROM usable u WHERE (u.title, u.year) = (w.title, w.year) AND u.week_start < w.week_start) AS raters_gained
  FROM (SELECT DISTINCT week_start, title, year FROM usable) w)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY raters_gained DESC, title, year) AS INTEGER) AS week_rank,
       title, year, raters_gained
FROM gains WHERE raters_gained > 0
QUALIFY week_rank <= 10"""


def _unreadable(source: str, table: str, column: str, parsed: str) -> str:
    return (f"SELECT '{source}' AS source, '{column}' AS column_name, {column} AS value, "
            f"count(*) AS row_count FROM {table} "
            f"WHERE {column} IS NOT NULL AND {parsed} IS NULL GROUP BY {column}")


LOAD_REJECTS_SQL = "\nUNION ALL\n".join([
    _unreadable("catalog", "film_catalog", "year", _year("year")),
    _unreadable("catalog", "film_catalog", "rating", _rating("rating")),
    _unreadable("catalog", "film_catalog", "metascore", _number("metascore")),
    _unreadable("catalog", "film_catalog", "votes", _whole("votes")),
    _unreadable("catalog", "film_catalog", "gross", _number("gross")),
    _unreadable("listing", "genre_listing", "year", _year("year")),
    _unreadable("listing", "genre_listing", "run_length", _run_length("run_length", False)),
    _unreadable("listing", "genre_listing", "rating", _rating("rating")),
    _unreadable("listing", "genre_listing", "num_raters", _whole("num_raters")),
    _unreadable("listing", "genre_listing", "num_reviews", _whole("num_reviews")),
])

REFERENCE_SQL = {
    "catalog_load": CATALOG_LOAD_SQL,
    "listing_load": LISTING_LOAD_SQL,
    "listing_load_per_source": LISTING_LOAD_PER_SOURCE_SQL,
    "pooled_load": POOLED_LOAD_SQL,
    "catalog_duplicate_groups": CATALOG_DUPLICATE_GROUPS_SQL,
    "listing_duplicate_groups": LISTING_DUPLICATE_GROUPS_SQL,
    "catalog_csv_export": CATALOG_CSV_EXPORT_SQL,
    "load_row_counts": LOAD_ROW_COUNTS_SQL,
    "full_reload": FULL_RELOAD_SQL,
    "film_ratings": FILM_RATINGS_SQL,
    "film_ratings_per_source": FILM_RATINGS_PER_SOURCE_SQL,
    "film_votes": FILM_VOTES_SQL,
    "film_votes_per_source": FILM_VOTES_PER_SOURCE_SQL,
    "actor_film_counts": ACTOR_FILM_COUNTS_SQL,
    "common_films": COMMON_FILMS_SQL,
    "all_films": ALL_FILMS_SQL,
    "listing_only_films": LISTING_ONLY_FILMS_SQL,
    "film_summary": FILM_SUMMARY_SQL,
    "listing_snapshot_conflicts": LISTING_SNAPSHOT_CONFLICTS_SQL,
    "films_per_genre": FILMS_PER_GENRE_SQL,
    "films_per_genre_per_source": FILMS_PER_GENRE_PER_SOURCE_SQL,
    "genre_mean_rating": GENRE_MEAN_RATING_SQL,
    "genre_mean_rating_per_source": GENRE_MEAN_RATING_PER_SOURCE_SQL,
    "mean_runtime": MEAN_RUNTIME_SQL,
    "mean_runtime_per_source": MEAN_RUNTIME_PER_SOURCE_SQL,
    "genre_mean_runtime": GENRE_MEAN_RUNTIME_SQL,
    "genre_mean_runtime_per_source": GENRE_MEAN_RUNTIME_PER_SOURCE_SQL,
    "top_rated": TOP_RATED_SQL,
    "top_rated_per_source": TOP_RATED_PER_SOURCE_SQL,
    "bottom_rated": BOTTOM_RATED_SQL,
    "bottom_rated_per_source": BOTTOM_RATED_PER_SOURCE_SQL,
    "most_voted": MOST_VOTED_SQL,
    "most_voted_per_source": MOST_VOTED_PER_SOURCE_SQL,
    "most_voted_with_ties": MOST_VOTED_WITH_TIES_SQL,
    "most_reviewed": MOST_REVIEWED_SQL,
    "weighted_rating": WEIGHTED_RATING_SQL,
    "weighted_rating_per_source": WEIGHTED_RATING_PER_SOURCE_SQL,
    "top_per_decade": TOP_PER_DECADE_SQL,
    "top_per_decade_per_source": TOP_PER_DECADE_PER_SOURCE_SQL,
    "top_per_decade_range": TOP_PER_DECADE_RANGE_SQL,
    "decade_max_rating": DECADE_MAX_RATING_SQL,
    "decade_max_rating_per_source": DECADE_MAX_RATING_PER_SOURCE_SQL,
    "decade_mean_rating": DECADE_MEAN_RATING_SQL,
    "decade_mean_rating_per_source": DECADE_MEAN_RATING_PER_SOURCE_SQL,
    "top_actors": TOP_ACTORS_SQL,
    "top_film_actors": TOP_FILM_ACTORS_SQL,
    "top_film_actors_per_source": TOP_FILM_ACTORS_PER_SOURCE_SQL,
    "director_actor_pairs": DIRECTOR_ACTOR_PAIRS_SQL,
    "review_page_lookup": REVIEW_PAGE_LOOKUP_SQL,
    "director_film_stats": DIRECTOR_FILM_STATS_SQL,
    "genre_decade_counts": GENRE_DECADE_COUNTS_SQL,
    "genre_pair_counts": GENRE_PAIR_COUNTS_SQL,
    "review_fetch_health": REVIEW_FETCH_HEALTH_SQL,
    "listing_stream_load": LISTING_LOAD_SQL,
    "films_per_genre_stream": FILMS_PER_GENRE_SQL,
    "film_rating_history": FILM_RATING_HISTORY_SQL,
    "load_rejects": LOAD_REJECTS_SQL,
    "listing_daily_merge": LISTING_DAILY_MERGE_SQL,
    "trending_films": TRENDING_FILMS_SQL,
    "near_title_matches": NEAR_TITLE_MATCHES_SQL,
    "review_refetch_queue": REVIEW_REFETCH_QUEUE_SQL,
}
