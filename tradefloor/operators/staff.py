"""Staff sign-up audit against referral codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def referral_usage(codes: DataFrame, staff: DataFrame) -> DataFrame:
    """Accepted uses, redeemers in order, refusals beyond the limit, exhaustion per code.

    A staff row redeems a code when its typed code, trimmed and upper-cased,
    equals the code.  Redemptions are taken in sign-up order (ties by staff
    id); a positive ``usage_limit`` accepts only that many, 0 is unlimited.
    """
    typed = staff.select(F.upper(F.trim("referral_code")).alias("_code"), F.col("id").alias("staff_id"), "created_at")
    limits = codes.select(F.upper("code").alias("_code"), "usage_limit")
    redemptions = typed.join(limits, "_code")
    rn = F.row_number().over(Window.partitionBy("_code").orderBy("created_at", "staff_id"))
    ranked = redemptions.select("*", rn.alias("rn"))
    accepted = (F.col("usage_limit") <= 0) | (F.col("rn") <= F.col("usage_limit"))
    per_code = ranked.groupBy("_code").agg(
        F.count_if(accepted).alias("uses"),
        F.count_if(~accepted).alias("refused"),
        F.sort_array(F.collect_list(F.when(accepted, F.struct("rn", "staff_id")))).alias("_acc"),
    )
    out = codes.select("code", "usage_limit", "used").join(per_code, F.upper(F.col("code")) == F.col("_code"), "left")
    uses = F.coalesce("uses", F.lit(0)).cast("bigint")
    return out.select(
        "code",
        uses.alias("uses"),
        F.coalesce(F.transform("_acc", lambda x: x["staff_id"]), F.array().cast("array<string>")).alias("redeemers"),
        F.coalesce("refused", F.lit(0)).cast("bigint").alias("refused"),
        ((F.col("usage_limit") > 0) & (uses >= F.col("usage_limit"))).alias("exhausted"),
        F.col("used").alias("stored_used"),
    )
