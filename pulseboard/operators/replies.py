"""How often and how fast messages are answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import ratio, utc_day
from pulseboard.operators.experiments import exact_quantile


def reply_times(messages: DataFrame, within_seconds: int = 86400) -> DataFrame:
    """One row per message: its ``date`` and the ``seconds`` to the first answer, NULL without one.

    An answer goes the other way, later, and at most ``within_seconds`` after the message.
    Messages to oneself or without a sender or receiver are left out. A conversation is
    cut into slots as long as the limit, so an answer lies in the message's slot or is the
    first of the next one, and even a conversation of years is never sorted as a whole.
    """
    limit = within_seconds * 1_000_000
    up = F.col("user_id") < F.col("receiver_id")
    at = F.unix_micros("time")
    sent = messages.where("user_id <> receiver_id").select(
        F.least("user_id", "receiver_id").alias("low"),
        F.greatest("user_id", "receiver_id").alias("high"),
        F.floor(at / F.lit(limit)).alias("slot"), at.alias("at"), utc_day().alias("date"),
        F.when(up, at).alias("up_at"), F.when(~up, at).alias("down_at"))
    # The first messages of a slot, seen from the slot before; they have no date of their own.
    upcoming = sent.groupBy("low", "high", (F.col("slot") - 1).alias("slot")).agg(
        F.min("at").alias("at"), F.min("up_at").alias("up_at"), F.min("down_at").alias("down_at"))
    later = (Window.partitionBy("low", "high", "slot").orderBy(F.desc("at"))
             .rangeBetween(Window.unboundedPreceding, -1))
    answer = F.when(F.col("up_at").isNotNull(), F.last("down_at", ignorenulls=True).over(later)) \
        .otherwise(F.last("up_at", ignorenulls=True).over(later))
    wait = F.col("answer") - F.col("at")
    return (sent.unionByName(upcoming, allowMissingColumns=True).withColumn("answer", answer)
            .where("date is not null")
            .select("date", F.when(wait <= limit, wait / 1e6).alias("seconds")))


def reply_report(replies: DataFrame) -> DataFrame:
    """Per day: messages, how many were answered, and the median time to the answer."""
    totals = replies.groupBy("date").agg(F.count("*").alias("messages"),
                                         F.count("seconds").alias("answered"))
    median = exact_quantile(replies, ["date"], 0.5, "seconds", position=F.ceil(F.col("m") / 2) - 1)
    return totals.join(median, "date", "left").select(
        "date", "messages", "answered", ratio("answered", "messages").alias("answered_share"),
        F.col("quantile").alias("median_reply_seconds"))
