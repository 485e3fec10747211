"""DuckDB reference SQL for the model inputs and the linear baseline."""

from quotemill.plans.inputs_sql import (
    BY_DATE,
    VALUE_COLUMNS,
    RETURNS,
    round_to_cents,
    indicators_cte,
)

_FEATURE_COLUMNS = "open, high, low, close, volume, sma_7, sma_14, rsi"

_FEATURES = f"""{RETURNS}, {indicators_cte("bars")},
    features AS (
        FROM (SELECT ticker, trade_date, {VALUE_COLUMNS}, sma_7, sma_14, rsi FROM indicators) WHERE COLUMNS(*) IS NOT NULL),
    labelled AS (
        SELECT *, lead(close) OVER ({BY_DATE}) AS target, lead(trade_date) OVER ({BY_DATE}) AS target_date,
               row_number() OVER ({BY_DATE} DESC) AS age, count(*) OVER (PARTITION BY ticker) >= 50 AS enough
        FROM features)"""

COMPLETE_ROWS = f"WITH {RETURNS} FROM bars WHERE COLUMNS(*) IS NOT NULL"

MODEL_FEATURES = f"WITH {_FEATURES} FROM features"

MIN_HISTORY_GATE = (
    f"WITH {_FEATURES} FROM features QUALIFY count(*) OVER (PARTITION BY ticker) >= 50"
)

NEXT_CLOSE_TARGET = f"WITH {_FEATURES} SELECT ticker, trade_date, close, target, target_date FROM labelled"

TRAINING_MATRIX = f"""
    WITH {_FEATURES} SELECT ticker, trade_date, {_FEATURE_COLUMNS}, target, target_date FROM labelled WHERE enough AND age > 1"""

SCORING_ROW = f"WITH {_FEATURES} SELECT ticker, trade_date, {_FEATURE_COLUMNS} FROM labelled WHERE enough AND age = 2"

MODEL_READINESS = f"""
    WITH {_FEATURES}
    SELECT ticker, (SELECT count(*) FROM bars WHERE bars.ticker = companies.ticker) AS bars,
           count(age) AS feature_rows, count(age) >= 50 AS ready,
           max(trade_date) FILTER (enough AND age = 2) AS scoring_date,
           max(close) FILTER (enough AND age = 2) AS base_close, max(trade_date) FILTER (enough) AS latest_feature_date
    FROM companies LEFT JOIN labelled USING (ticker) GROUP BY companies.ticker"""

NEXT_RETURNS = f"""
    WITH {_FEATURES}
    FROM (SELECT ticker, trade_date, lead(day_return) OVER ({BY_DATE}) AS target FROM returns)
    SEMI JOIN features USING (ticker, trade_date) WHERE target IS NOT NULL"""

LINEAR_BASELINE = f"""
    WITH {RETURNS},
    fits AS (
        SELECT ticker, count(*) AS pairs, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
        FROM (SELECT ticker, lag(day_return) OVER ({BY_DATE}) AS x, day_return AS y FROM returns)
        WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ticker HAVING count(*) >= 49 AND max(x) - min(x) > 1e-9)
    SELECT fits.*, trade_date AS base_date, close AS base_close,
           close * (1 + intercept + slope * day_return) AS prediction
    FROM fits JOIN returns USING (ticker) QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)"""

WEEKLY_PROJECTION = f"""
    SELECT ticker, base_date, base_close, prediction, {round_to_cents("prediction")} AS next_day,
           {round_to_cents("base_close + 7 * (prediction - base_close)")} AS next_week
    FROM ({LINEAR_BASELINE})"""
