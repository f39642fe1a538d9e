"""Expressions that map probabilities and market levels to classes, bands and display strings."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, greatest, lit, when

VIX_CALM_THRESHOLD = 15
VIX_CRISIS_THRESHOLD = 30


@dataclass(frozen=True)
class Threshold:
    """Decision threshold: predicts class 1 above `value`, and also at `value` if `inclusive`."""

    value: float
    inclusive: bool = False

    def flags(self, score: Column) -> Column:
        """Return true where class 1 is predicted."""
        return score >= self.value if self.inclusive else score > self.value

    def predict(self, score: Column) -> Column:
        """Return the predicted class, 0 or 1."""
        return self.flags(score).cast("int")


# Predicts the more probable class; a probability of exactly 0.5 maps to class 0.
DEFAULT_THRESHOLD = Threshold(0.5)

# The operating point for signals, lowered to improve recall on gold rallies.
SIGNAL_THRESHOLD = Threshold(0.4, inclusive=True)


def predicted_winner(p_gold: Column) -> Column:
    """Return `Gold` or `Stocks`, whichever is more likely to outperform."""
    return when(DEFAULT_THRESHOLD.flags(p_gold), "Gold").otherwise("Stocks")


def percent_text(fraction: Column) -> Column:
    """Format a fraction as a percentage such as `44.0%`, using half-even rounding."""
    return concat(format_number(fraction * 100, 1), lit("%"))


def prediction_display_columns(p_gold: Column) -> list[Column]:
    """Return the four user-facing string columns for a predicted probability."""
    return [
        predicted_winner(p_gold).alias("prediction"),
        percent_text(p_gold).alias("probability_gold"),
        percent_text(1 - p_gold).alias("probability_stocks"),
        concat(predicted_winner(p_gold), lit(" will outperform")).alias("winner"),
    ]


def confidence_columns(p_gold: Column) -> list[Column]:
    """Return columns for the predicted class and its probability."""
    return [
        DEFAULT_THRESHOLD.predict(p_gold).alias("prediction_label"),
        greatest(p_gold, 1 - p_gold).alias("prediction_score"),
    ]


def confidence_band(p_gold: Column) -> Column:
    """Bucket a probability by signal direction and strength."""
    return (
        when(p_gold < 0.4, "stocks")
        .when(p_gold <= 0.6, "uncertain")
        .when(p_gold <= 0.7, "gold")
        .otherwise("strong_gold")
    )


def vix_regime(vix: Column) -> Column:
    """Classify the volatility regime from the VIX level, which must be finite or null."""
    return (
        when(vix.isNull(), "unknown")
        .when(vix > VIX_CRISIS_THRESHOLD, "crisis")
        .when(vix < VIX_CALM_THRESHOLD, "calm")
        .otherwise("normal")
    )
