"""Feature engineering: per-row features, address and network profiles, and the risk rules.

The feature table is one lazy plan: two keyed aggregates (sending and receiving side), one
global aggregate, two equi-joins and a one-row broadcast. Amounts are summed as exact wei
decimals and converted to ETH once, so totals do not depend on partitioning or row order.

Scale notes:
    * Counterparty counts are exact without ``count_distinct``: transactions are first reduced
      to one row per (sender, receiver) pair, then counted per address. A hot address (an
      exchange wallet sending a third of all rows) is spread over many tasks by the pair
      shuffle, and the second aggregate is combined map-side, so no task holds its rows.
    * Profiles grow with the number of addresses, so they are never forced to broadcast. Only
      the few hot addresses (at most 1,000, each above 1/1000 of the rows) are split off and
      joined map-side from a broadcast; all other rows take the shuffle join.
    * The network profile is exactly one row, the only side that is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainrisk.functions import rules
from chainrisk.functions.units import (
    FEATURE_WINDOW_HOURS,
    USD_PER_ETH,
    safe_ratio,
    wei_to_eth,
    wei_to_gwei,
)
from chainrisk.operators.skew import hot_keys, hot_split_left_join
from chainrisk.schemas import FEATURE_COLUMNS, NETWORK_PROFILE_COLUMNS


def input_length(txs: DataFrame) -> Column:
    """Length of each transaction's ``input`` (null counts as empty), or its ``input_length`` if only that is at hand."""
    return F.col("input_length") if "input_length" in txs.columns else F.length(F.coalesce(F.col("input"), F.lit("")))


def basic_features(txs: DataFrame, usd_per_eth: float = USD_PER_ETH, extra: Sequence[str] = ()) -> DataFrame:
    """Per-row features of transactions in wei: units, contract flag, gas efficiency, USD value.

    Keeps ``hash`` (as ``transaction_hash``) and the addresses verbatim. A null ``input``
    counts as empty. ``extra`` transaction columns are carried along unchanged.
    """
    amount = wei_to_eth("value")
    gas = F.col("gas_used").cast("double")
    length = input_length(txs)
    return txs.select(
        amount.alias("transaction_amount"),
        wei_to_gwei("gas_price").alias("gas_price"),
        gas.alias("gas_used"),
        F.col("timestamp").cast("double").alias("block_time"),
        (length > 2).alias("is_contract_interaction"),
        length.cast("int").alias("input_data_length"),
        F.col("from_address"),
        F.col("to_address"),
        F.when(gas > 0, amount / F.when(gas > 0, gas)).otherwise(F.lit(0.0)).alias("gas_efficiency"),
        (amount * F.lit(usd_per_eth)).alias("value_usd"),
        F.col("hash").alias("transaction_hash"),
        *[F.col(c) for c in extra],
    )


def address_pairs(txs: DataFrame) -> DataFrame:
    """One row per (sender, receiver) pair with wei totals, extremes and times.

    Null counterparties form their own pair, so they count once as a distinct counterparty.
    """
    return txs.groupBy("from_address", "to_address").agg(
        F.sum("value").alias("wei_sum"),
        F.count(F.lit(1)).alias("n"),
        F.max("value").alias("wei_max"),
        F.min("value").alias("wei_min"),
        F.min("timestamp").alias("t_min"),
        F.max("timestamp").alias("t_max"),
    )


def sender_profiles(txs: DataFrame | None, pairs: DataFrame | None = None) -> DataFrame:
    """Sending-side statistics per sender address (rows with a null sender get none)."""
    pairs = address_pairs(txs) if pairs is None else pairs
    sent = (
        pairs.where(F.col("from_address").isNotNull())
        .groupBy(F.col("from_address").alias("address"))
        .agg(
            F.sum("wei_sum").alias("wei_sent"),
            F.sum("n").alias("transaction_count"),
            F.max("wei_max").alias("wei_max"),
            F.min("wei_min").alias("wei_min"),
            F.min("t_min").alias("first_transaction_time"),
            F.max("t_max").alias("last_transaction_time"),
            F.count(F.lit(1)).alias("unique_recipients_count"),
        )
    )
    return sent.select(
        "address",
        wei_to_eth("wei_sent").alias("total_sent"),
        F.col("transaction_count").cast("long").alias("transaction_count"),
        (wei_to_eth("wei_sent") / F.col("transaction_count")).alias("avg_transaction_value"),
        wei_to_eth("wei_max").alias("max_transaction_value"),
        wei_to_eth("wei_min").alias("min_transaction_value"),
        "first_transaction_time",
        "last_transaction_time",
        F.col("unique_recipients_count").cast("long").alias("unique_recipients_count"),
    )


def receiver_profiles(txs: DataFrame | None, pairs: DataFrame | None = None) -> DataFrame:
    """Receiving-side statistics per receiver address: total received and distinct senders."""
    pairs = address_pairs(txs) if pairs is None else pairs
    recv = (
        pairs.where(F.col("to_address").isNotNull())
        .groupBy(F.col("to_address").alias("address"))
        .agg(F.sum("wei_sum").alias("wei_received"), F.count(F.lit(1)).alias("unique_senders_count"))
    )
    return recv.select(
        "address",
        wei_to_eth("wei_received").alias("total_received"),
        F.col("unique_senders_count").cast("long").alias("unique_senders_count"),
    )


def side_totals(pairs: DataFrame) -> DataFrame:
    """Totals per address and side (``from_address`` or ``to_address``), from one pass over the pairs."""
    sides = F.array(*[F.struct(F.lit(c).alias("side"), F.col(c).alias("address")) for c in ("from_address", "to_address")])
    ends = pairs.select(F.explode(sides).alias("_end"), "wei_sum", "n", "t_min", "t_max").where("_end.address is not null")
    return ends.groupBy("_end.side", "_end.address").agg(
        F.sum("wei_sum").alias("wei"), F.sum("n").alias("transaction_count"), F.min("t_min").alias("first_transaction_time"),
        F.max("t_max").alias("last_transaction_time"), F.count(F.lit(1)).alias("counterparties"))


def lookup_profiles(totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``join_sender`` and ``join_receiver`` look up, from ``side_totals``."""
    senders = totals.where("side = 'from_address'").select(
        "address", wei_to_eth("wei").alias("total_sent"), "transaction_count",
        (wei_to_eth("wei") / F.col("transaction_count")).alias("avg_transaction_value"),
        "first_transaction_time", "last_transaction_time", F.col("counterparties").alias("unique_recipients_count"))
    receivers = totals.where("side = 'to_address'").select(
        "address", wei_to_eth("wei").alias("total_received"), F.col("counterparties").alias("unique_senders_count"))
    return senders, receivers


def address_profiles(txs: DataFrame) -> DataFrame:
    """Per-address profile over both roles; sent-side columns count sent rows only.

    A receive-only address has 0 in every sent-side column, a send-only address 0 on the
    received side, and a self-transfer counts in both roles.
    """
    return profiles_from_pairs(address_pairs(txs))


def profiles_from_pairs(pairs: DataFrame) -> DataFrame:
    """Address profiles from a (sender, receiver) pair table, as built by ``address_pairs``."""
    sent = sender_profiles(None, pairs)
    recv = receiver_profiles(None, pairs)
    j = sent.join(recv, "address", "full_outer")
    z = F.lit(0.0)
    return j.select(
        "address",
        F.coalesce("total_sent", z).alias("total_sent"),
        F.coalesce("total_received", z).alias("total_received"),
        F.coalesce("transaction_count", F.lit(0).cast("long")).alias("transaction_count"),
        F.coalesce("avg_transaction_value", z).alias("avg_transaction_value"),
        F.coalesce("max_transaction_value", z).alias("max_transaction_value"),
        F.coalesce("min_transaction_value", z).alias("min_transaction_value"),
        F.coalesce("first_transaction_time", F.lit(0).cast("long")).alias("first_transaction_time"),
        F.coalesce("last_transaction_time", F.lit(0).cast("long")).alias("last_transaction_time"),
        F.coalesce("unique_recipients_count", F.lit(0).cast("long")).alias("unique_recipients_count"),
        F.coalesce("unique_senders_count", F.lit(0).cast("long")).alias("unique_senders_count"),
    )


# How the totals of an address combine: those of its transactions so far with those of new ones.
TOTALS = {
    "wei_sent": F.sum, "transaction_count": F.sum, "wei_max": F.max, "wei_min": F.min,
    "first_transaction_time": F.min, "last_transaction_time": F.max, "unique_recipients_count": F.sum,
    "wei_received": F.sum, "unique_senders_count": F.sum,
}


def added_pairs(added: DataFrame, earlier: DataFrame) -> DataFrame:
    """``address_pairs`` of new transactions, with ``is_new``: 1 for pairs without a transaction before, else 0.

    ``earlier`` has the changes to transactions of these pairs (and maybe others) with their ``sign``.
    """
    both = added.unionByName(earlier.select("from_address", "to_address", "sign"), allowMissingColumns=True)
    pairs = both.groupBy("from_address", "to_address").agg(
        F.sum("value").alias("wei_sum"),
        F.count_if(F.col("sign").isNull()).alias("n"),
        F.max("value").alias("wei_max"),
        F.min("value").alias("wei_min"),
        F.min("timestamp").alias("t_min"),
        F.max("timestamp").alias("t_max"),
        (F.coalesce(F.sum("sign"), F.lit(0)) <= 0).cast("int").alias("is_new"),
    )
    return pairs.where("n > 0")


def sent_totals(pairs: DataFrame) -> DataFrame:
    """Exact sending-side totals per address, from all of its pairs or from those of new transactions."""
    is_new = F.col("is_new") if "is_new" in pairs.columns else F.lit(1)
    return pairs.where(F.col("from_address").isNotNull()).groupBy(F.col("from_address").alias("address")).agg(
        F.sum("wei_sum").alias("wei_sent"), F.sum("n").alias("transaction_count"),
        F.max("wei_max").alias("wei_max"), F.min("wei_min").alias("wei_min"),
        F.min("t_min").alias("first_transaction_time"), F.max("t_max").alias("last_transaction_time"),
        F.sum(is_new).alias("unique_recipients_count"),
    )


def received_totals(pairs: DataFrame) -> DataFrame:
    """Exact receiving-side totals per address, like ``sent_totals``."""
    is_new = F.col("is_new") if "is_new" in pairs.columns else F.lit(1)
    return pairs.where(F.col("to_address").isNotNull()).groupBy(F.col("to_address").alias("address")).agg(
        F.sum("wei_sum").alias("wei_received"), F.sum(is_new).alias("unique_senders_count"))


def updated_totals(new: DataFrame, before: DataFrame | None, version: str) -> DataFrame:
    """The totals of all addresses in ``new``: added to the last ones in ``before``, or in their place if ``rebuilt``.

    ``version`` is the column that orders the rows that an address has in ``before``.
    """
    both = new.withColumn("last", F.lit(None).cast("string"))
    if before is not None:
        both = both.unionByName(before.select("address", F.col(version).alias("last"), *TOTALS), allowMissingColumns=True)
    is_new = F.col("last").isNull()
    state = F.when(~is_new, F.struct("last", *TOTALS))
    met = both.groupBy("address").agg(
        F.max(state).alias("_before"), F.coalesce(F.max("rebuilt"), F.lit(False)).alias("_rebuilt"), F.count_if(is_new).alias("_new"),
        *[combine(F.when(is_new, F.col(c))).alias(c) for c, combine in TOTALS.items()]).where("_new > 0")
    pairwise = {F.sum: lambda a, b: F.coalesce(a + b, a, b), F.max: F.greatest, F.min: F.least}
    return met.select("address", *[
        pairwise[combine](F.col(c), F.when(~F.col("_rebuilt"), F.col(f"_before.{c}"))).cast(
            "decimal(38,0)" if c in ("wei_sent", "wei_received", "wei_max", "wei_min") else "long").alias(c)
        for c, combine in TOTALS.items()])


def profiles_from_totals(totals: DataFrame) -> DataFrame:
    """Address profiles from the exact totals of each address; a side without transactions is 0."""
    amounts = {
        "total_sent": wei_to_eth("wei_sent"), "total_received": wei_to_eth("wei_received"),
        "avg_transaction_value": wei_to_eth("wei_sent") / F.col("transaction_count"),
        "max_transaction_value": wei_to_eth("wei_max"), "min_transaction_value": wei_to_eth("wei_min"),
    }
    counts = [c for c in TOTALS if not c.startswith("wei_")]
    return totals.select("address", *[F.coalesce(v, F.lit(0.0)).alias(c) for c, v in amounts.items()],
                         *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in counts])


def network_profile(txs: DataFrame, window_hours: int = FEATURE_WINDOW_HOURS) -> DataFrame:
    """Whole-batch network statistics as one row; no row for an empty batch.

    ``transaction_frequency`` is the row count divided by the window length, whatever the real
    time span. One global aggregate, combined map-side.
    """
    gwei = wei_to_gwei("gas_price")
    amount = wei_to_eth("value")
    agg = txs.agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(gwei).alias("avg_gas_price"),
        F.max(gwei).alias("max_gas_price"),
        F.min(gwei).alias("min_gas_price"),
        F.stddev_samp(gwei).alias("gas_price_std"),
        F.sum("value").alias("_wei_total"),
        F.max("value").alias("_wei_max"),
        F.stddev_samp(amount).alias("transaction_value_std"),
        F.max("timestamp").alias("_t_max"),
        F.min("timestamp").alias("_t_min"),
        F.avg(F.col("gas_used").cast("double")).alias("avg_gas_used"),
        F.sum("gas_used").alias("total_gas_used"),
        F.avg((input_length(txs) > 2).cast("double")).alias("contract_interaction_rate"),
    )
    return agg.where(F.col("_n") > 0).select(
        "avg_gas_price",
        "max_gas_price",
        "min_gas_price",
        "gas_price_std",
        wei_to_eth("_wei_total").alias("total_transaction_volume"),
        (wei_to_eth("_wei_total") / F.col("_n")).alias("avg_transaction_value"),
        wei_to_eth("_wei_max").alias("max_transaction_value"),
        "transaction_value_std",
        (F.col("_n") / F.lit(float(window_hours))).alias("transaction_frequency"),
        ((F.col("_t_max") - F.col("_t_min")).cast("double") / 3600.0).alias("time_span_hours"),
        "avg_gas_used",
        F.col("total_gas_used").cast("long").alias("total_gas_used"),
        "contract_interaction_rate",
    ).select(*NETWORK_PROFILE_COLUMNS)


def join_sender(features: DataFrame, senders: DataFrame, hot: Sequence[str] | None = None) -> DataFrame:
    """Left equi-join of the sender's sent-side profile; 0 when the sender is unknown."""
    s = senders.select(
        F.col("address").alias("_s_address"),
        F.col("total_sent").alias("sender_total_sent"),
        F.col("transaction_count").alias("sender_transaction_count"),
        F.col("avg_transaction_value").alias("sender_avg_transaction_value"),
        F.col("unique_recipients_count").alias("sender_unique_recipients"),
        ((F.col("last_transaction_time") - F.col("first_transaction_time")).cast("double") / 3600.0)
        .alias("sender_account_age_hours"),
    )
    j = hot_split_left_join(features, "from_address", s, "_s_address", hot)
    return j.fillna(0, subset=["sender_total_sent", "sender_transaction_count", "sender_avg_transaction_value",
                               "sender_unique_recipients", "sender_account_age_hours"])


def join_receiver(features: DataFrame, receivers: DataFrame, hot: Sequence[str] | None = None) -> DataFrame:
    """Left equi-join of the receiver's received-side profile; 0 when unknown."""
    r = receivers.select(
        F.col("address").alias("_r_address"),
        F.col("total_received").alias("receiver_total_received"),
        F.col("unique_senders_count").alias("receiver_unique_senders"),
    )
    j = hot_split_left_join(features, "to_address", r, "_r_address", hot)
    return j.fillna(0, subset=["receiver_total_received", "receiver_unique_senders"])


def join_network(features: DataFrame, network: DataFrame) -> DataFrame:
    """Adds the three network columns to every row from the one-row profile (0 when absent).

    The profile is one row by construction, so broadcasting it is safe at any data size; a
    left join keeps every row when the profile is empty.
    """
    n = network.select(
        F.lit(1).alias("_nk"),
        F.col("avg_gas_price").alias("network_avg_gas_price"),
        F.col("transaction_frequency").alias("network_transaction_frequency"),
        F.col("contract_interaction_rate").alias("network_contract_interaction_rate"),
        F.col("avg_transaction_value").alias("_network_avg_value"),
    )
    j = features.withColumn("_nk", F.lit(1)).join(F.broadcast(n), "_nk", "left").drop("_nk")
    return j.fillna(0.0, subset=["network_avg_gas_price", "network_transaction_frequency",
                                 "network_contract_interaction_rate", "_network_avg_value"])


def anomaly_ratios(features: DataFrame, window_hours: int = FEATURE_WINDOW_HOURS) -> DataFrame:
    """Comparisons with the network and the counterparty, with guarded denominators."""
    return features.select(
        "*",
        safe_ratio(F.col("gas_price"), F.col("network_avg_gas_price"), 1.0).alias("gas_price_anomaly"),
        safe_ratio(F.col("transaction_amount"), F.col("_network_avg_value"), 1.0).alias("transaction_value_anomaly"),
        safe_ratio(F.col("sender_total_sent"), F.col("receiver_total_received"), 0.0).alias("sender_to_receiver_ratio"),
        (F.col("sender_transaction_count") / F.lit(float(window_hours)) - F.col("network_transaction_frequency"))
        .alias("transaction_frequency_anomaly"),
    )


def with_risk_score(features: DataFrame, weights=rules.RISK_RULE_WEIGHTS) -> DataFrame:
    """``risk_score``: the capped sum of the weights of the rules that hold."""
    return features.withColumn("risk_score", rules.weighted_score(rules.risk_rule_conditions(), weights))


def features_with_context(txs: DataFrame, senders: DataFrame, receivers: DataFrame, network: DataFrame,
                          window_hours: int = FEATURE_WINDOW_HOURS, extra: Sequence[str] = ()) -> DataFrame:
    """Features of transactions with address and network context, ratios and score, in table order.

    The addresses are looked up first: whole amounts take fewer bytes to shuffle than the features made of them.
    """
    needed = ["hash", "from_address", "to_address", "value", "gas_price", "gas_used", "timestamp"]
    rows = txs.select(*dict.fromkeys([*needed, *extra]), input_length(txs).alias("input_length"))
    hot_senders, hot_receivers = hot_keys(rows, ["from_address", "to_address"])
    met = join_receiver(join_sender(rows, senders, hot_senders), receivers, hot_receivers)
    context = [c for c in met.columns if c not in rows.columns]
    f = join_network(basic_features(met, extra=[*context, *extra]), network)
    f = anomaly_ratios(f, window_hours)
    f = with_risk_score(f)
    return f.select(*FEATURE_COLUMNS, *extra)


def engineer_features(txs: DataFrame, window_hours: int = FEATURE_WINDOW_HOURS,
                      extra: Sequence[str] = (),
                      keep: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Transactions to the 26-column feature table; profiles cover the whole batch.

    ``txs`` should hold one row per hash (for example valid current transactions). ``extra``
    transaction columns (such as ``block_number``) follow the 26 feature columns. ``keep``, when
    given, stores the totals of all addresses once (for example ``chainrisk.session.materialize``), so
    that the lookups read them instead of recomputing their aggregates per use.
    """
    totals = side_totals(address_pairs(txs))
    senders, receivers = lookup_profiles(totals if keep is None else keep(totals, "address_totals"))
    return features_with_context(
        txs, senders, receivers, network_profile(txs, window_hours), window_hours, extra,
    )


def fired_rules_column() -> Column:
    return rules.fired_rules(rules.risk_rule_conditions())


def address_risk_rollup(features: DataFrame, high_risk_above: float = 0.5) -> DataFrame:
    """Per sending address: transactions, how many score above ``high_risk_above``, their share,
    the highest and mean risk score and the ETH sent, for watch lists.

    One keyed aggregate that combines map-side, so a hot sender is reduced before the shuffle.
    """
    high = F.col("risk_score") > F.lit(high_risk_above)
    agg = features.groupBy(F.col("from_address").alias("address")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(high).alias("high_risk_transactions"),
        F.max("risk_score").alias("max_risk_score"),
        F.avg("risk_score").alias("mean_risk_score"),
        F.sum("transaction_amount").alias("total_sent"),
    )
    return agg.select("address", "transactions", "high_risk_transactions",
                      (F.col("high_risk_transactions") / F.col("transactions")).alias("high_risk_share"),
                      "max_risk_score", "mean_risk_score", "total_sent")
