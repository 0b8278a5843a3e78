"""Who invents with whom, and the networks that shared grants connect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantline.operators.analytics import inventor_patent_counts
from grantline.sources.workspace import reliable_checkpoint

#: Keys with more rows than this share of all (and than LARGE) are few enough to broadcast.
SHARE = 10_000
LARGE = 10_000


def join_counted(rows: DataFrame, facts: DataFrame, key: str, n: str) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row per ``key`` and says in ``n`` how many rows it meets.

    Keys that hold more than one row in ``SHARE`` number less than that; their
    facts are broadcast, so their rows stay where they are. All other keys are
    too small to burden the task that joins them.
    """
    total = facts.agg(F.sum(n)).first()[0] or 0
    limit = max(LARGE, total // SHARE)
    if total <= limit:
        return rows.join(facts, key)
    many = rows.join(F.broadcast(facts.where(F.col(n) > limit)), key)
    return many.unionByName(rows.join(facts.where(F.col(n) <= limit), key))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that is linked with another.

    ``component`` is the smallest node reachable; nodes may be text or numbers.
    Every round, nodes first pass their larger neighbours on to their smallest
    one, then their smaller neighbours. This keeps components intact and turns
    a chain of n nodes into a star within about log n rounds. It ends when each
    node is linked with its component only, which is seen exactly. Rounds are
    written to the checkpoint folder, so lost executors cost one at most.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = reliable_checkpoint(links.distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = reliable_checkpoint(both.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n")))
        if lowest.where("low < a AND n > 1").isEmpty():
            return lowest.select(F.col("a").alias("node"), F.least("a", "low").alias("component"))
        up = join_counted(both, lowest, "a", "n").where("b > a")
        up = reliable_checkpoint(up.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = reliable_checkpoint(up.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n")))
        down = join_counted(up, lowest, "a", "n").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = reliable_checkpoint(down.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())


def inventor_networks(inventors: DataFrame) -> DataFrame:
    """``(inventor_id, co_inventor_count, network_id, network_size)`` for every inventor id of the cleaned inventors.

    Co-inventors share a grant; a network is all that chains of co-inventors
    connect, named after its smallest id. In a grant everyone is linked with
    its smallest id alone, so grants with thousands of inventors make no pairs
    for that. Pairs are made only to count the co-inventors of people with
    several shared grants; others have those of their one grant.
    """
    members = reliable_checkpoint(inventors.where("inventor_id IS NOT NULL").select("patent_id", "inventor_id").distinct())
    teams = members.groupBy("patent_id").agg(F.count("*").alias("size"), F.min("inventor_id").alias("first"))
    shared = reliable_checkpoint(join_counted(members, reliable_checkpoint(teams), "patent_id", "size").where("size > 1"))

    found = connected_components(shared.select(F.col("inventor_id").alias("a"), F.col("first").alias("b")))
    sizes = reliable_checkpoint(found.groupBy("component").agg(F.count("*").alias("network_size")))
    networks = join_counted(found, sizes, "component", "network_size").withColumnRenamed("node", "inventor_id")

    grants = shared.groupBy("inventor_id").agg(F.count("*").alias("grants"), (F.max("size") - 1).alias("others"))
    several = grants.where("grants > 1").select("inventor_id")
    pairs = shared.join(several, "inventor_id", "left_semi").select("patent_id", "inventor_id")
    pairs = pairs.join(shared.select("patent_id", F.col("inventor_id").alias("other")), "patent_id").where("other != inventor_id")
    counted = pairs.select("inventor_id", "other").distinct().groupBy("inventor_id").agg(F.count("*").alias("others"))
    counts = grants.where("grants = 1").select("inventor_id", "others").unionByName(counted)

    everyone = members.select("inventor_id").distinct()
    return everyone.join(counts.join(networks, "inventor_id"), "inventor_id", "left").select(
        "inventor_id",
        F.coalesce("others", F.lit(0)).alias("co_inventor_count"),
        F.coalesce("component", "inventor_id").alias("network_id"),
        F.coalesce("network_size", F.lit(1)).alias("network_size"),
    )


#: Steps between two looks at how much has changed.
STEPS = 5


def inventor_influence(inventors: DataFrame, damping: float = 0.85, error: float = 0.01) -> DataFrame:
    """``(inventor_id, name, influence)``: how central everyone is among co-inventors, 1 on average.

    Everyone has ``1 - damping`` of their own and passes ``damping`` of their
    influence on to co-inventors, by the number of grants shared with each. In
    one grant all get the same from each other, so a step needs each grant's
    sum only, never its pairs. Ties are as strong in both directions, so
    Chebyshev's method applies: a step goes beyond the new values, away from
    those before the last, and far fewer steps are enough. People are
    numbered, since every step shuffles all ties twice.

    Steps end when no value can be further than the share ``error`` from the
    exact one: passing on brings the largest relative error down at least by
    the factor ``1 - (1 - damping) / largest influence``.
    """
    members = reliable_checkpoint(inventors.where("inventor_id IS NOT NULL").select("patent_id", "inventor_id").distinct())
    grant, person = Window.partitionBy("patent_id"), Window.partitionBy("person")
    people = reliable_checkpoint(members.groupBy("inventor_id").agg(F.count("*").alias("grants")).withColumn("person", F.monotonically_increasing_id()))
    ties = join_counted(members, people, "inventor_id", "grants").select("patent_id", "person")
    ties = ties.withColumn("others", F.count("*").over(grant) - 1).where("others > 0")
    ties = ties.withColumn("strength", F.sum("others").over(person)).drop("others")
    ties = reliable_checkpoint(ties.withColumns({"influence": F.lit(1.0), "before": F.lit(1.0)}))
    beyond = 1.0
    while True:
        for _ in range(STEPS):
            passed = F.col("influence") / F.col("strength")
            ties = ties.withColumn("got", F.sum(passed).over(grant) - passed)
            ties = ties.withColumn("new", 1 - damping + damping * F.sum("got").over(person))
            further = beyond * F.col("new") + (1 - beyond) * F.col("before")
            ties = ties.select("patent_id", "person", "strength", further.alias("influence"), F.col("influence").alias("before"), "new")
            beyond = 1 / (1 - damping**2 * (beyond / 4 if beyond > 1 else 1 / 2))
        ties = reliable_checkpoint(ties)
        change, most = ties.agg(F.max(F.abs(F.col("before") / F.col("new") - 1)), F.max("new")).first()
        if change is None or change * (most / (1 - damping)) <= error / 2:
            break
    found = ties.groupBy("person").agg(F.max("new").alias("influence")).join(people, "person").select("inventor_id", "influence")
    names = inventor_patent_counts(inventors).where("inventor_id IS NOT NULL").select("inventor_id", "name")
    return names.join(found, "inventor_id", "left").fillna(1.0, ["influence"])
