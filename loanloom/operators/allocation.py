"""Replay each loan's postings with daily interest accrual, and allocate payments to fees, interest and principal.

Each loan state depends on the previous one, but interest only accrues between days, and within a day the result depends
only on sums. Postings are therefore aggregated by day, only the days are replayed sequentially, and each posting's
state is derived from an opening balance and running sums. Even the suspense account needs only one replay step per
day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels
from loanloom.functions.columns import let, scan_states
from loanloom.functions.dates import month_end_after
from loanloom.functions.interest import BALANCE_TYPE, simple_interest
from loanloom.functions.numbers import (
    MONEY_TOTAL_TYPE,
    sum_money,
    divide_if_positive,
    total,
)
from loanloom.operators.joins import has_null_key

# The order in which a day's postings are applied.
POSTING_ORDER = (
    policy.ORIGINATION,
    policy.ADVANCE,
    policy.FEE,
    policy.PAYMENT,
    policy.WRITE_OFF,
)

POSTING_COLUMNS = (
    "transaction_id",
    "loan_id",
    "transaction_date",
    "transaction_type",
    "amount",
)
DUE_COLUMNS = ("fees_due", "interest_due", "principal_due")

_LOAN_DAY_KEYS = ["loan_id", "transaction_date"]
_BLOCK_KEYS = [*_LOAN_DAY_KEYS, "transaction_type", "id_span"]
_IDS_PER_BLOCK_BITS = 20


def _posting_deltas() -> dict[str, Column]:
    """Return a posting's contribution to each daily sum. `paid` includes reversals, while `received` excludes them."""
    txn_type = F.col("transaction_type")
    amount = F.col("amount")
    conditions = {
        "lent": txn_type.isin(policy.ORIGINATION, policy.ADVANCE),
        "charged": txn_type == policy.FEE,
        "paid": txn_type == policy.PAYMENT,
        "received": (txn_type == policy.PAYMENT) & (amount > 0),
    }
    return {
        name: F.when(condition, amount).otherwise(0)
        for name, condition in conditions.items()
    }


def _settle_fees_and_interest(
    opening: Column, charged: Column, received: Column
) -> tuple[Column, Column]:
    """Apply a day's received payments to fees first and then to interest, and return both amounts."""
    fees = F.least(received, F.greatest(opening["fees_due"] + charged, F.lit(0)))
    return fees, F.least(received - fees, F.greatest(opening["interest_due"], F.lit(0)))


def _balance_struct(*amounts: Column) -> Column:
    return F.struct(
        *(
            amount.cast(BALANCE_TYPE).alias(name)
            for name, amount in zip(DUE_COLUMNS, amounts)
        )
    )


def _balance_after(opening: Column, sums: Column, is_written_off: Column) -> Column:
    fees, interest = _settle_fees_and_interest(
        opening, sums["charged"], sums["received"]
    )
    outstanding = _balance_struct(
        opening["fees_due"] + sums["charged"] - fees,
        opening["interest_due"] - interest,
        opening["principal_due"] + sums["lent"] - (sums["paid"] - fees - interest),
    )
    return F.when(
        is_written_off, _balance_struct(*[F.lit(0)] * len(DUE_COLUMNS))
    ).otherwise(outstanding)


def filter_replayable_postings(transactions: DataFrame) -> DataFrame:
    """Return postings with a non-null ID, loan, date and amount, and a transaction type that affects the balance."""
    postings = transactions.filter(F.col("transaction_type").isin(*POSTING_ORDER))
    return postings.select(*POSTING_COLUMNS).filter(~has_null_key(POSTING_COLUMNS))


def _aggregate_daily_postings(postings: DataFrame) -> DataFrame:
    is_write_off = F.col("transaction_type") == policy.WRITE_OFF
    amounts = _posting_deltas() | {"written_off": F.when(is_write_off, F.col("amount"))}
    sums = (total(amount).alias(name) for name, amount in amounts.items())
    return postings.groupBy(*_LOAN_DAY_KEYS).agg(
        *sums, F.bool_or(is_write_off).alias("is_written_off")
    )


def replay_daily_balances(
    postings: DataFrame, applications: DataFrame, *, summed: bool = False
) -> DataFrame:
    """Replay balances and return one row per funded loan and day with postings.

    Each row has the day's `sums`, the `opening` balance including interest accrued since the previous posting day, and
    a `follows_write_off` flag. A loan's rate comes from its first application and defaults to 0 if null.

    Set `summed` if `postings` already has one row per loan and day, with the `_posting_deltas` sums and
    `is_written_off`.
    """
    daily_totals = postings if summed else _aggregate_daily_postings(postings)
    funded = applications.filter(
        labels.in_book(policy.MAIN_BOOK) & labels.is_serviced() & labels.is_funded()
    )
    rates = funded.groupBy(F.col("loan_num").alias("loan_id")).agg(
        F.coalesce(F.min_by("effective_apr", "application_number"), F.lit(0))
        .cast("decimal(9,4)")
        .alias("rate")
    )

    def build_state(
        day: Column,
        opening: Column,
        closing: Column,
        follows_write_off: Column,
        is_written_off: Column,
    ) -> Column:
        fields = {
            "day": day,
            "opening": opening,
            "closing": closing,
            "follows_write_off": follows_write_off,
        }
        return F.struct(
            *(field.alias(name) for name, field in fields.items()),
            is_written_off.alias("is_written_off"),
        )

    def apply_day(prev: Column, sums: Column) -> Column:
        fees, interest, principal = (prev["closing"][name] for name in DUE_COLUMNS)
        day = sums["transaction_date"]
        follows_write_off = prev["follows_write_off"] | prev["is_written_off"]
        accrued = simple_interest(
            F.greatest(principal, F.lit(0)), F.col("rate"), F.datediff(day, prev["day"])
        )
        is_written_off = sums["is_written_off"]
        return let(
            _balance_struct(fees, interest + accrued, principal),
            lambda opening: build_state(
                day,
                opening,
                _balance_after(opening, sums, is_written_off),
                follows_write_off,
                is_written_off,
            ),
        )

    zero_balance = _balance_struct(*[F.lit(0)] * len(DUE_COLUMNS))
    false = F.lit(False)
    states = scan_states(
        "days",
        build_state(
            F.col("days")[0]["transaction_date"],
            zero_balance,
            zero_balance,
            false,
            false,
        ),
        apply_day,
    )
    return (
        daily_totals.groupBy("loan_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "transaction_date", *daily_totals.drop(*_LOAN_DAY_KEYS).columns
                    )
                )
            ).alias("days")
        )
        .join(rates, "loan_id")
        .select(
            "loan_id",
            F.inline(F.arrays_zip("days", F.slice(states, 2, F.size("days")))).alias(
                "sums", "state"
            ),
        )
        .select(
            "loan_id",
            "sums.transaction_date",
            "sums",
            "state.opening",
            "state.follows_write_off",
        )
    )


def _compute_block_opening_balances(
    postings: DataFrame, applications: DataFrame
) -> DataFrame:
    """Return one row per block of a replayed loan's postings, with the block's `opening` balance.

    One shuffle co-locates a day's blocks, giving the sums before each block and, from the last block, the daily totals.
    """
    deltas = _posting_deltas()
    txn_type = F.col("transaction_type")
    day_window = Window.partitionBy(*_LOAN_DAY_KEYS).orderBy(
        F.array_position(F.lit(list(POSTING_ORDER)), txn_type), "id_span"
    )
    prior_blocks_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_sums = F.struct(
        *(
            F.zeroifnull(F.sum(name).over(prior_blocks_window)).alias(name)
            for name in deltas
        )
    )
    blocks = (
        # Each block has a single transaction type, so only two sums need to be shuffled.
        postings.groupBy(*_BLOCK_KEYS)
        .agg(
            F.sum("amount").alias("amount"),
            F.sum(deltas["paid"] - deltas["received"]).alias("reversed"),
        )
        .repartition(*_LOAN_DAY_KEYS)
        .withColumns(deltas | {"received": deltas["paid"] - F.col("reversed")})
        .withColumns(
            {
                "carried": prior_sums,
                "ends_day": F.isnull(F.lead("id_span").over(day_window)),
            }
        )
    )
    daily_totals = blocks.filter("ends_day").select(
        *_LOAN_DAY_KEYS,
        *((F.col("carried")[name] + F.col(name)).alias(name) for name in deltas),
        (txn_type == policy.WRITE_OFF).alias("is_written_off"),
    )
    day_openings = replay_daily_balances(
        daily_totals, applications, summed=True
    ).select(*_LOAN_DAY_KEYS, "opening")
    opening = _balance_after(
        F.col("opening"), F.col("carried"), is_written_off=F.lit(False)
    )
    return blocks.join(day_openings, _LOAN_DAY_KEYS).select(
        *_BLOCK_KEYS, opening.alias("opening")
    )


def _with_running_sums(postings: DataFrame, applications: DataFrame) -> DataFrame:
    """Return the postings of replayed loans with their block's `opening` balance and inclusive running sums (`so_far`).

    Postings are shuffled once, into blocks whose size is bounded by their ID range, and every step reuses that shuffle.
    """
    # A nullable join key would add a null filter to the join, causing a second scan and shuffle.
    id_bucket = F.coalesce(
        F.shiftright("transaction_id", _IDS_PER_BLOCK_BITS), F.lit(0)
    )
    partitioned = postings.repartition(*_BLOCK_KEYS[:-1], id_bucket).withColumn(
        "id_span", id_bucket
    )
    deltas = _posting_deltas()
    block_window = (
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy("transaction_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = F.struct(
        *(
            F.sum(name).over(block_window).cast(BALANCE_TYPE).alias(name)
            for name in deltas
        )
    )
    return (
        partitioned.join(
            _compute_block_opening_balances(partitioned, applications), _BLOCK_KEYS
        )
        .withColumns(deltas)
        .withColumn("so_far", running_sums)
    )


def allocate_postings(postings: DataFrame, applications: DataFrame) -> DataFrame:
    """Allocate each posting of a funded loan to fees, interest and principal, and add the balances due after it."""
    opening = F.col("opening")
    running_sums = F.col("so_far")
    settled_after = _settle_fees_and_interest(
        opening, running_sums["charged"], running_sums["received"]
    )
    settled_before = _settle_fees_and_interest(
        opening, running_sums["charged"], running_sums["received"] - F.col("received")
    )
    fees, interest = (
        after - before for after, before in zip(settled_after, settled_before)
    )
    allocations = {
        "fees_paid": fees,
        "interest_paid": interest,
        "principal_paid": F.col("paid") - fees - interest,
    }
    return (
        _with_running_sums(postings, applications)
        .withColumn(
            "owed",
            _balance_after(
                opening, running_sums, F.col("transaction_type") == policy.WRITE_OFF
            ),
        )
        .select(
            *POSTING_COLUMNS,
            *(
                amount.cast(MONEY_TOTAL_TYPE).alias(name)
                for name, amount in allocations.items()
            ),
            *(
                F.col("owed")[name].cast(MONEY_TOTAL_TYPE).alias(name)
                for name in DUE_COLUMNS
            ),
        )
    )


def compute_monthly_yield(
    daily_balances: DataFrame, loans: DataFrame, vintage_principal: DataFrame
) -> DataFrame:
    """Compute income, write-offs, recoveries and annualized yields on average principal per product and month.

    Each loan is counted once, under the product of its first application. `vintage_principal` holds `principal` by
    `product` and `snapshot_date`, and may have multiple rows per key.
    """
    sums = F.col("sums")
    fees, interest = _settle_fees_and_interest(
        F.col("opening"), sums["charged"], sums["received"]
    )
    grouped_loans = loans.filter(labels.is_serviced()).groupBy(
        F.col("loan_num").alias("loan_id")
    )
    amounts = {
        "interest_income": interest,
        "fee_income": fees,
        "written_off": sums["written_off"],
        "recovered": F.when(F.col("follows_write_off"), sums["paid"] - fees - interest),
    }
    income = (
        daily_balances.join(
            grouped_loans.agg(
                F.min_by("product", "application_number").alias("product")
            ),
            "loan_id",
        )
        .withColumns(
            amounts
            | {"month_end": F.last_day("transaction_date"), "months_later": F.lit(0)}
        )
        .select("product", "month_end", "months_later", *amounts)
    )
    # A month-end balance feeds the averages of its own month and the next, but only creates a row for its own month.
    balances = vintage_principal.withColumn(
        "months_later", F.explode(F.lit([0, 1]))
    ).select(
        "product",
        month_end_after("snapshot_date", "months_later").alias("month_end"),
        "months_later",
        "principal",
    )
    gross_income = F.col("interest_income") + F.col("fee_income")
    net_income = (gross_income + F.col("recovered") - F.col("written_off")).cast(
        MONEY_TOTAL_TYPE
    )
    return (
        income.unionByName(balances, allowMissingColumns=True)
        .groupBy("product", "month_end")
        .agg(
            *(sum_money(name).alias(name) for name in amounts),
            (total("principal").cast("double") / 2).alias("average_principal"),
            F.min("months_later").alias("months_later"),
        )
        .filter(F.col("months_later") == 0)
        .select(
            *(
                "product",
                "month_end",
                *amounts,
                net_income.alias("net_income"),
                "average_principal",
            ),
            divide_if_positive(gross_income * 12, "average_principal").alias(
                "gross_yield"
            ),
            divide_if_positive(net_income * 12, "average_principal").alias("net_yield"),
        )
    )
