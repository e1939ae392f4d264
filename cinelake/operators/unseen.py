"""Select each user's top-N unseen items from a shared ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.joins import counted_lookup
from cinelake.operators.ranking import top_per_group
from cinelake.scratch import materialize


def top_unseen_items(
    members: DataFrame,
    ranking: DataFrame,
    seen: DataFrame,
    top_n: int,
    *,
    user: str,
    group: str,
    item: str,
) -> DataFrame:
    """Return each user's first ``top_n`` unseen items from their group's ranking.

    ``members`` maps each user to one group, ``ranking`` has a 1-based ``rank`` for each group's
    items, and ``seen`` holds user-item pairs. ``place`` numbers each user's output rows.

    Users are never joined to a full ranking. Each result is within ``top_n`` ranks after the start
    or after a seen rank, so the cost is proportional to the number of seen items.
    """
    seen_counts = seen.groupBy(user).agg(F.count("*").alias("_seen"))
    # Upper bound on the rank a user needs, reached when they have seen only top-ranked items.
    max_rank = (F.zeroifnull("_seen") + top_n).alias("_reach")
    members = materialize(
        members.join(seen_counts, user, "left").select(user, group, max_rank)
    )
    pruned_ranking = _truncate_ranking(
        ranking.select(group, item, "rank"), members, group, "_reach"
    )
    seen_with_group = counted_lookup(
        seen, members.filter(F.col("_reach") > top_n), [user]
    )
    seen_ranks = counted_lookup(seen_with_group, pruned_ranking, [group, item])
    bounded_ranks = seen_ranks.filter(F.col("rank") <= F.col("_reach"))
    start_ranks = bounded_ranks.select(user, group, "rank").union(
        members.select(user, group, F.lit(0))
    )
    unseen_ranks = (
        start_ranks.withColumn("_behind", F.explode(F.sequence(F.lit(0), F.lit(top_n))))
        .groupBy(user, group, (F.col("rank") + F.col("_behind")).alias("rank"))
        .agg(F.min("_behind").alias("_behind"))
        .filter(F.col("_behind") > 0)
        .drop("_behind")
    )
    # The join key is skewed: most users in a group need the same few ranks.
    top_ranks = materialize(top_per_group(unseen_ranks, [user], ["rank"], top_n))
    return counted_lookup(
        top_ranks, _truncate_ranking(ranking, top_ranks, group, "rank"), [group, "rank"]
    )


def _truncate_ranking(
    ranking: DataFrame, required_ranks: DataFrame, group: str, rank_col: str
) -> DataFrame:
    """Truncate each group's ranking at its maximum ``rank_col`` in ``required_ranks``."""
    max_ranks = required_ranks.groupBy(group).agg(F.max(rank_col).alias("_depth"))
    return (
        counted_lookup(ranking, max_ranks, [group])
        .filter("rank <= _depth")
        .drop("_depth")
    )
