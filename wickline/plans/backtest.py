"""Batch job that backtests every pattern on stored price history."""

from pyspark.sql import DataFrame

from wickline.operators.backtest import HOLDING_BARS, equity_curves
from wickline.operators.bars import as_history, clean_bars
from wickline.operators.splits import valid_splits
from wickline.schemas import require_schema
from wickline.sources.outputs import replace_table


def write_equity_curves(
    rows: DataFrame, actions: DataFrame, output: str, holding_bars: int = HOLDING_BARS
) -> DataFrame:
    """Backtest each pattern long and short across all symbols, and write its daily equity curve.

    Prices are adjusted for the splits in the corporate ``actions``. A rerun overwrites ``output/equity``.
    Returns the curves read back from the output.
    """
    splits = valid_splits(require_schema(actions, "corporate_actions"))
    return replace_table(
        equity_curves(clean_bars(as_history(rows)), splits, holding_bars),
        f"{output}/equity",
    )
