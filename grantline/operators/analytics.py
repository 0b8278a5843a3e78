"""Analytical queries over the cleaned tables.

Counting rules shared by every query:

* An inventor or company is its id, not its name: one id never splits by
  spelling and equal names of different ids stay apart. A NULL id forms one
  group of its own.
* Its display name is pinned to the row with the smallest ``(patent_id, name)``
  (text by code point, NULL first), so results never depend on row order.
* Counts are exact counts of distinct grants. Spark plans them as an aggregate
  on ``(group, patent_id)`` followed by a partial + final count per group, so a
  hot group (one country holds half of all grants) is combined map-side
  rather than sent to one task.
* Ties are broken by the smaller id (or country), NULL first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.operators.rows import side_by_side

PATENT_COUNT = "patent_count"


def _counts_by(df: DataFrame, key: str) -> DataFrame:
    """Distinct grants per ``key`` with the pinned name of each group.

    Distinct (key, patent) pairs are formed first, carrying the smallest name
    of the pair NULL first; the per-group step then needs only ``count`` and a
    ``min`` over (patent_id, name), both of which combine map-side.
    """
    pairs = df.groupBy(key, "patent_id").agg(
        F.min(F.struct(F.col("name").isNotNull().alias("has_name"), F.col("name"))).alias("n")
    )
    return pairs.groupBy(key).agg(
        F.count(F.lit(1)).alias(PATENT_COUNT),
        F.min(F.struct("patent_id", F.col("n.has_name").alias("has_name"), F.col("n.name").alias("name"))).alias("first"),
    ).select(key, F.col("first.name").alias("name"), F.col(PATENT_COUNT))


def inventor_patent_counts(inventors: DataFrame) -> DataFrame:
    """``inventor_id, name, patent_count`` for every inventor id (NULL one group)."""
    return _counts_by(inventors, "inventor_id")


def company_patent_counts(companies: DataFrame) -> DataFrame:
    """``assignee_id, name, patent_count`` for every company id (NULL one group)."""
    return _counts_by(companies, "assignee_id")


def ranked(counts: DataFrame, key: str, n: int | None) -> DataFrame:
    """Groups by count descending, then ``key`` ascending NULL first; first ``n``."""
    ordered = counts.orderBy(F.col(PATENT_COUNT).desc(), F.col(key).asc_nulls_first())
    return ordered if n is None else ordered.limit(n)


def top_inventors(inventors: DataFrame, n: int | None = 20) -> DataFrame:
    """``name, patent_count`` of the ``n`` inventors with the most grants."""
    return ranked(inventor_patent_counts(inventors), "inventor_id", n).select("name", PATENT_COUNT)


def top_companies(companies: DataFrame, n: int | None = 20) -> DataFrame:
    """``name, patent_count`` of the ``n`` companies with the most grants."""
    return ranked(company_patent_counts(companies), "assignee_id", n).select("name", PATENT_COUNT)


def located_inventors(inventors: DataFrame, locations: DataFrame) -> DataFrame:
    """Inventor rows joined to their place's country (one row per country).

    The place table is small next to the inventor rows; adaptive execution
    broadcasts it when its measured size is under the broadcast threshold, and
    otherwise the skew-join rule splits the hot place's partition.
    """
    return inventors.join(locations, on="location_id", how="inner")


def country_patent_counts(inventors: DataFrame, locations: DataFrame) -> DataFrame:
    """``country, patent_count``: distinct grants per inventor country."""
    pairs = located_inventors(inventors, locations).select("country", "patent_id").distinct()
    return pairs.groupBy("country").agg(F.count(F.lit(1)).alias(PATENT_COUNT))


def top_countries(inventors: DataFrame, locations: DataFrame, n: int | None = 20) -> DataFrame:
    """``country, patent_count`` of the ``n`` countries with the most grants."""
    return ranked(country_patent_counts(inventors, locations), "country", n)


def summary_totals(patents: DataFrame, inventors: DataFrame, companies: DataFrame) -> DataFrame:
    """One row: grant rows, distinct inventor ids and distinct company ids.

    Each total is a global aggregate (one row); the three rows are combined
    side by side without a join.
    """
    p = patents.agg(F.count(F.lit(1)).alias("total_patents"))
    i = inventors.agg(F.countDistinct("inventor_id").alias("total_inventors"))
    c = companies.agg(F.countDistinct("assignee_id").alias("total_companies"))
    return side_by_side(p, i, c)


def yearly_trends(patents: DataFrame) -> DataFrame:
    """``year, patents_granted``: grant rows per year, ascending, no gap filling."""
    return (
        patents.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("patents_granted"))
        .orderBy("year")
    )


DETAIL_COLUMNS = ("patent_id", "patent_title", "year", "inventor_name", "country", "company_name")


def patent_details(
    patents: DataFrame,
    inventors: DataFrame,
    locations: DataFrame,
    companies: DataFrame,
    n: int | None = 20,
    inventor_rows: DataFrame | None = None,
) -> DataFrame:
    """Grants joined to inventors, their countries and (left) to companies.

    Every combination of matching rows is a row. With ``n`` the rows are
    sorted by all six columns (NULL first) and the first ``n`` kept. Rows are
    sorted by ``patent_id`` first and every grant with a located inventor
    gives at least one row, so the first ``n`` rows all belong to the ``n``
    smallest such grant ids. Those ids are found on two narrow columns, and
    only their grants are joined, instead of building the whole inventor x
    company fan-out with titles. ``inventors`` hold in-scope grants only.
    ``inventor_rows`` may give the inventor rows before deduplication for
    that id search (repeats do not change which ids exist). Never count these
    rows: they multiply inventors by companies.
    """
    p = patents.select("patent_id", "patent_title", "year")
    i = inventors.select("patent_id", F.col("name").alias("inventor_name"), "location_id")
    c = companies.select("patent_id", F.col("name").alias("company_name"))
    if n is not None:
        search = inventors if inventor_rows is None else inventor_rows
        located_ids = (
            search.select("patent_id", "location_id")
            .join(locations.select("location_id"), on="location_id", how="left_semi")
            .select("patent_id")
            .distinct()
        )
        first_ids = located_ids.where(F.col("patent_id").isNotNull()).orderBy("patent_id").limit(n)
        p = p.join(first_ids, on="patent_id", how="left_semi")
        i = i.join(first_ids, on="patent_id", how="left_semi")
        c = c.join(first_ids, on="patent_id", how="left_semi")
    joined = (
        p.join(i, on="patent_id", how="inner")
        .join(locations, on="location_id", how="inner")
        .join(c, on="patent_id", how="left")
        .select(*DETAIL_COLUMNS)
    )
    if n is None:
        return joined
    return joined.orderBy(*[F.col(col).asc_nulls_first() for col in DETAIL_COLUMNS]).limit(n)


def country_leaders(inventors: DataFrame, locations: DataFrame) -> DataFrame:
    """``country, inventor_id, name, patent_count``: one leader per country.

    Each inventor id is credited with all its located grants and sits in one
    country, taken with the name from its located row with the smallest
    ``(patent_id, name, country)``. A country's leader has the highest count,
    ties to the smaller id. Both steps are aggregates (no window), so the
    country holding half of all inventors is combined map-side.
    """
    located = located_inventors(inventors, locations)
    pairs = located.groupBy("inventor_id", "patent_id").agg(
        F.min(
            F.struct(
                F.col("name").isNotNull().alias("has_name"),
                F.col("name"),
                F.col("country"),
            )
        ).alias("n")
    )
    per_inventor = pairs.groupBy("inventor_id").agg(
        F.count(F.lit(1)).alias(PATENT_COUNT),
        F.min(
            F.struct(
                "patent_id",
                F.col("n.has_name").alias("has_name"),
                F.col("n.name").alias("name"),
                F.col("n.country").alias("country"),
            )
        ).alias("first"),
    )
    best = per_inventor.groupBy(F.col("first.country").alias("country")).agg(
        F.min(
            F.struct(
                (-F.col(PATENT_COUNT)).alias("neg_count"),
                F.col("inventor_id").isNotNull().alias("has_id"),
                F.col("inventor_id"),
                F.col("first.name").alias("name"),
            )
        ).alias("best")
    )
    return best.select(
        "country",
        F.col("best.inventor_id").alias("inventor_id"),
        F.col("best.name").alias("name"),
        (-F.col("best.neg_count")).alias(PATENT_COUNT),
    )


def top_inventor_per_country(
    inventors: DataFrame, locations: DataFrame, n: int | None = 20
) -> DataFrame:
    """``country, name, patent_count`` of the ``n`` strongest country leaders."""
    leaders = country_leaders(inventors, locations)
    ordered = leaders.orderBy(F.col(PATENT_COUNT).desc(), F.col("country").asc())
    if n is not None:
        ordered = ordered.limit(n)
    return ordered.select("country", "name", PATENT_COUNT)


def patents_by_type_and_year(patents: DataFrame) -> DataFrame:
    """``year, patent_type, patents_granted``: grant rows per year and grant type."""
    return (
        patents.where(F.col("year").isNotNull())
        .groupBy("year", "patent_type")
        .agg(F.count(F.lit(1)).alias("patents_granted"))
        .orderBy("year", F.col("patent_type").asc_nulls_first())
    )


def inventor_name_variants(inventors: DataFrame) -> DataFrame:
    """``inventor_id, name, n_names, patent_count`` for ids seen with several names.

    ``n_names`` counts the distinct non-NULL display names of one inventor id,
    so a reviewer can check how one person's spellings were merged; ``name``
    is the pinned display name. Rows without an id are no one person and stay out. Both aggregates combine map-side.
    """
    counts = inventor_patent_counts(inventors)
    names = (
        inventors.where(F.col("name").isNotNull() & F.col("inventor_id").isNotNull())
        .select("inventor_id", "name")
        .distinct()
        .groupBy("inventor_id")
        .agg(F.count(F.lit(1)).alias("n_names"))
        .where(F.col("n_names") > 1)
    )
    joined = names.join(counts, on=names["inventor_id"].eqNullSafe(counts["inventor_id"]), how="inner")
    return joined.select(
        names["inventor_id"], counts["name"], F.col("n_names").cast("long"), counts[PATENT_COUNT]
    )


def company_inventor_countries(
    companies: DataFrame, inventors: DataFrame, locations: DataFrame
) -> DataFrame:
    """``assignee_id, name, country, patent_count``: where each company's grants were invented.

    A grant counts once for each (company, inventor country) pair it links.
    Both sides are reduced to distinct (patent, company) and (patent, country)
    pairs before the join on ``patent_id``, so the join multiplies only the
    few owners and countries of one grant; the count per pair then combines
    map-side even for the largest owner.
    """
    owners = companies.select("patent_id", "assignee_id").distinct()
    places = located_inventors(inventors, locations).select("patent_id", "country").distinct()
    pairs = owners.join(places, on="patent_id", how="inner")
    per_pair = pairs.groupBy("assignee_id", "country").agg(F.count(F.lit(1)).alias(PATENT_COUNT))
    names = company_patent_counts(companies).select(
        F.col("assignee_id").alias("owner_id"), F.col("name")
    )
    return per_pair.join(
        names, on=per_pair["assignee_id"].eqNullSafe(names["owner_id"]), how="inner"
    ).select("assignee_id", "name", "country", PATENT_COUNT)


def company_name_variants(companies: DataFrame) -> DataFrame:
    """``assignee_id, name, n_names, patent_count`` for company ids seen with several names.

    Organisation names are not normalised, so one owner may appear upper-cased,
    without its final period or with a trailing blank; this lists the ids
    where that happens, with the pinned name. Rows without an id stay out.
    """
    counts = company_patent_counts(companies)
    names = (
        companies.where(F.col("name").isNotNull() & F.col("assignee_id").isNotNull())
        .select("assignee_id", "name")
        .distinct()
        .groupBy("assignee_id")
        .agg(F.count(F.lit(1)).alias("n_names"))
        .where(F.col("n_names") > 1)
    )
    joined = names.join(counts, on=names["assignee_id"].eqNullSafe(counts["assignee_id"]), how="inner")
    return joined.select(
        names["assignee_id"], counts["name"], F.col("n_names").cast("long"), counts[PATENT_COUNT]
    )


LAG_QUANTILES = (0.1, 0.5, 0.9)


def _calendar_date(text_col: str) -> F.Column:
    """The date of ``YYYY-MM-DD`` text (a time suffix allowed); NULL when not a real day."""
    return F.to_date(F.try_to_timestamp(F.substring(F.col(text_col), 1, 10), F.lit("yyyy-MM-dd")))


def application_lag_by_year(
    patents: DataFrame, applications: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """``year, n_grants, lag_p10, lag_median, lag_p90``: days from filing to grant.

    Per grant year, over grants whose grant and filing dates are both real
    calendar days, the filing not after the grant (a year 9999 stands for an
    unknown date). The deciles are ``percentile_approx`` sketches (rank error
    at most 1/``accuracy``), merged map-side, so a year holding many grants
    never gathers its values in one task.
    """
    grants = patents.select("patent_id", "year", _calendar_date("patent_date").alias("granted")).distinct()
    filed = applications.select("patent_id", _calendar_date("filing_date").alias("filed"))
    lags = grants.join(filed, on="patent_id", how="inner").select(
        "year", F.datediff("granted", "filed").alias("lag_days")
    ).where(F.col("lag_days") >= 0)
    per_year = lags.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_grants"),
        F.percentile_approx("lag_days", list(LAG_QUANTILES), accuracy).alias("q"),
    )
    return per_year.select(
        "year",
        F.col("n_grants").cast("long"),
        F.col("q")[0].cast("long").alias("lag_p10"),
        F.col("q")[1].cast("long").alias("lag_median"),
        F.col("q")[2].cast("long").alias("lag_p90"),
    ).orderBy("year")


def inventor_moves(inventors: DataFrame, locations: DataFrame) -> DataFrame:
    """``inventor_id, country, patent_count, n_countries, assigned``: inventors in several countries.

    One row per (inventor id, country) for ids whose located rows fall in more
    than one country, with the distinct grants in that country. ``assigned``
    marks the country the one-country rule of :func:`country_leaders` credits
    with all of the inventor's grants. Rows without an inventor id stay out. All steps are aggregates and joins on
    the inventor id; no window spans an inventor's rows.
    """
    located = located_inventors(inventors.where(F.col("inventor_id").isNotNull()), locations)
    per_country = (
        located.select("inventor_id", "country", "patent_id")
        .distinct()
        .groupBy("inventor_id", "country")
        .agg(F.count(F.lit(1)).alias(PATENT_COUNT))
    )
    spread = (
        per_country.groupBy("inventor_id")
        .agg(F.count(F.lit(1)).alias("n_countries"))
        .where(F.col("n_countries") > 1)
        .select(F.col("inventor_id").alias("spread_id"), "n_countries")
    )
    pinned = located.groupBy("inventor_id", "patent_id").agg(
        F.min(F.struct(F.col("name").isNotNull().alias("has_name"), "name", "country")).alias("n")
    ).groupBy("inventor_id").agg(
        F.min(F.struct("patent_id", F.col("n.has_name").alias("has_name"), F.col("n.name").alias("name"),
                       F.col("n.country").alias("country"))).alias("first")
    ).select(F.col("inventor_id").alias("pinned_id"), F.col("first.country").alias("assigned_country"))
    moved = per_country.join(spread, on=F.col("inventor_id").eqNullSafe(F.col("spread_id")), how="inner")
    moved = moved.select("inventor_id", "country", PATENT_COUNT, F.col("n_countries").cast("long"))
    out = moved.join(pinned, on=F.col("inventor_id").eqNullSafe(F.col("pinned_id")), how="inner")
    return out.select(
        "inventor_id",
        "country",
        F.col(PATENT_COUNT),
        "n_countries",
        (F.col("country") == F.col("assigned_country")).alias("assigned"),
    )


def country_share_by_year(
    patents: DataFrame, inventors: DataFrame, locations: DataFrame
) -> DataFrame:
    """``year, country, patent_count, year_patents, share_pct`` of located grants.

    ``patent_count`` is the distinct grants of the year with an inventor in the
    country; ``year_patents`` the distinct grants of the year with any located
    inventor, so shares of one year sum to 100 or more (a grant counts in each
    of its countries). Both counts are aggregates over distinct (year,
    country, patent) and (year, patent) pairs, combined map-side.
    """
    years = patents.select("patent_id", "year").where(F.col("year").isNotNull()).distinct()
    places = located_inventors(inventors, locations).select("patent_id", "country").distinct()
    triples = places.join(years, on="patent_id", how="inner")
    per_country = triples.groupBy("year", "country").agg(F.count(F.lit(1)).alias(PATENT_COUNT))
    per_year = (
        triples.select("year", "patent_id")
        .distinct()
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("year_patents"))
        .select(F.col("year").alias("y"), "year_patents")
    )
    out = per_country.join(per_year, on=F.col("year") == F.col("y"), how="inner")
    return out.select(
        "year",
        "country",
        F.col(PATENT_COUNT),
        F.col("year_patents"),
        (F.lit(100.0) * F.col(PATENT_COUNT) / F.col("year_patents")).alias("share_pct"),
    )
