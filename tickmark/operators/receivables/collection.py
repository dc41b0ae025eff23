"""Collection outcomes, roll rates and loss estimates for debts open at the audit date."""

from collections import Counter
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tickmark.functions.numbers import safe_divide, total
from tickmark.functions.text import map_literal_values
from tickmark.operators.learning import split_by_row_id, with_predicted_probability
from tickmark.operators.receivables.feed import (
    POSTING_ORDER,
    clean_keyed_updates,
    is_posted_by,
)
from tickmark.operators.receivables.ledger import (
    BUCKETS,
    PAID_STATUSES,
    WRITTEN_OFF_STATUSES,
    aging_bucket,
    clean_ledger,
    clean_ledger_with_key,
    is_outstanding,
    with_aging,
)
from tickmark.period import DateLike, to_calendar_date
from tickmark.plans.frames import latest_per_key
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize

PAID = "Paid"
WRITTEN_OFF = "Written Off"
OTHER = "Other"


def track_debt_transitions(
    raw_ledger_df: DataFrame, updates_df: DataFrame, as_of: DateLike, until: DateLike
) -> DataFrame:
    """Return each debt open at `as_of` with its `from_bucket` and `to_state` at the end of `until`.

    `balance` and `customer` are as of the audit date; `later_balance` is null unless the debt is
    still outstanding.
    """
    end_date = to_calendar_date(until)
    mutable_columns = ("due_date", "balance", "status")
    state = F.struct(*mutable_columns)
    debts_df = with_aging(
        clean_ledger_with_key(raw_ledger_df).filter(is_outstanding()), as_of
    ).select(
        "row_id",
        "invoice_key",
        "customer",
        "days_past_due",
        "aging_bucket",
        *mutable_columns,
    )
    posted_updates_df = clean_keyed_updates(updates_df).filter(is_posted_by(end_date))
    latest_updates_df = latest_per_key(
        posted_updates_df.select(
            "invoice_key", *POSTING_ORDER, "is_deleted", state.alias("new")
        ),
        ["invoice_key"],
        POSTING_ORDER,
    )
    status = F.col("status")
    to_state = (
        F.when(F.col("is_deleted"), OTHER)
        .when(status.isin(*PAID_STATUSES), PAID)
        .when(status.isin(*WRITTEN_OFF_STATUSES), WRITTEN_OFF)
        .when(is_outstanding(), aging_bucket(F.datediff(F.lit(end_date), "due_date")))
        .otherwise(OTHER)
    )
    return (
        skew_aware_join(debts_df, latest_updates_df, ["invoice_key"])
        .withColumn("opening_balance", F.col("balance"))
        .withColumns({name: F.coalesce("new", state)[name] for name in mutable_columns})
        .withColumn("to_state", to_state)
        .select(
            "row_id",
            "invoice_key",
            "customer",
            "days_past_due",
            F.col("aging_bucket").alias("from_bucket"),
            F.col("opening_balance").alias("balance"),
            "to_state",
            F.when(F.col("to_state").isin(*BUCKETS), F.col("balance")).alias(
                "later_balance"
            ),
        )
    )


def compute_roll_rates(transitions_df: DataFrame) -> DataFrame:
    """Compute the share of each aging bucket's balance that transitioned to each state."""
    transition_totals_df = transitions_df.groupBy("from_bucket", "to_state").agg(
        F.count("*").alias("invoice_count"), total("balance").alias("opening_balance")
    )
    bucket_balance = F.sum("opening_balance").over(Window.partitionBy("from_bucket"))
    return transition_totals_df.withColumn(
        "roll_rate", safe_divide("opening_balance", bucket_balance)
    )


def summarize_settlements(transitions_df: DataFrame) -> DataFrame:
    """Aggregate each customer's paid, written-off, reduced and remaining balances."""

    def sum_balance_for_state(state: str) -> Column:
        return total("balance", F.col("to_state") == state)

    return (
        transitions_df.groupBy("customer")
        .agg(
            F.count("*").alias("invoice_count"),
            total("balance").alias("opening_balance"),
            sum_balance_for_state(PAID).alias("paid_balance"),
            sum_balance_for_state(WRITTEN_OFF).alias("written_off_balance"),
            sum_balance_for_state(OTHER).alias("other_balance"),
            total(F.col("balance") - F.col("later_balance")).alias("reduced_balance"),
            total("later_balance").alias("remaining_balance"),
        )
        .withColumn(
            "collected_share",
            safe_divide(
                F.col("paid_balance") + F.col("reduced_balance"), "opening_balance"
            ),
        )
    )


def allowance(roll_rates_df: DataFrame) -> DataFrame:
    """Estimate each aging bucket's lifetime loss, assuming that roll rates stay constant."""
    roll_rates_df = materialize(roll_rates_df)
    # Safe to collect: at most 70 rows (7 buckets x 10 states), regardless of ledger size.
    solved_loss_rate = map_literal_values(
        "aging_bucket", _solve_loss_rates(roll_rates_df.collect())
    )
    # Guard against rounding pushing the lifetime loss rate below the first-quarter rate.
    loss_rate = F.greatest(solved_loss_rate, "first_quarter_loss_rate")
    write_off_rate = F.when(
        F.col("to_state") == WRITTEN_OFF, F.col("roll_rate")
    ).otherwise(0.0)
    return (
        roll_rates_df.groupBy(F.col("from_bucket").alias("aging_bucket"))
        .agg(
            total("opening_balance").alias("exposure"),
            F.sum(write_off_rate).alias("first_quarter_loss_rate"),
        )
        .withColumns(
            {
                "loss_rate": loss_rate,
                "allowance": F.col("exposure").cast("double") * loss_rate,
            }
        )
    )


def _solve_loss_rates(roll_rates: list[Row]) -> dict[str, float]:
    """Solve the absorbing Markov chain for each bucket's probability of ending in a write-off.

    Uses state elimination: buckets are removed one at a time and their inflows are redistributed
    over their outflows. A balance that only cycles among buckets has a loss rate of zero. Fractions
    keep the result exact even when a bucket's exit probability is very small.
    """
    flows = {bucket: Counter() for bucket in BUCKETS}
    for row in roll_rates:
        flows[row.from_bucket][row.to_state] = Fraction(row.opening_balance)
    for bucket, outflows in flows.items():
        del outflows[bucket]
        if not outflows:
            outflows[OTHER] = Fraction(1)
        for source_flows in flows.values():
            if inflow := source_flows.pop(bucket, 0):
                source_flows.update(
                    {
                        state: inflow * weight / outflows.total()
                        for state, weight in outflows.items()
                    }
                )
    return {
        bucket: float(absorbed[WRITTEN_OFF] / absorbed.total())
        for bucket, absorbed in flows.items()
    }


def forecast_payment(
    transitions_df: DataFrame, raw_ledger_df: DataFrame, as_of: DateLike
) -> DataFrame:
    """Predict the payment probability of each tracked debt, using only features from the ledger.

    The features are the debt's age and amount, and the customer's payment history on invoices due
    by the audit date.
    """
    is_paid = F.col("status").isin(*PAID_STATUSES)
    payment_history_df = (
        clean_ledger(raw_ledger_df)
        .filter(F.col("due_date") <= F.lit(to_calendar_date(as_of)))
        .groupBy("customer")
        .agg(
            F.log((F.count_if(is_paid) + 1) / (F.count_if(~is_paid) + 1)).alias(
                "track_record"
            )
        )
    )
    features_df = skew_aware_join(
        materialize(transitions_df), payment_history_df, ["customer"]
    ).select(
        "row_id",
        F.col("from_bucket").alias("aging_bucket"),
        split_by_row_id().alias("split"),
        (F.col("to_state") == PAID).alias("paid"),
        F.zeroifnull("track_record").alias("track_record"),
        F.zeroifnull(F.tanh(F.col("days_past_due") / 120)).alias("age"),
        F.log10(F.col("balance") / 1_000 + 0.001).alias("size"),
    )
    predictions_df = with_predicted_probability(
        features_df,
        "paid",
        "paid_probability",
        categories=["aging_bucket"],
        numbers=["track_record", "age", "size"],
        caution=1.0,
    )
    return predictions_df.select(
        "row_id", "aging_bucket", "split", "paid", "paid_probability"
    )
