"""Technical indicators, to be applied with `operators.indicators.with_indicators`.

Windows are measured in bars, not time. A window that is incomplete or contains a null yields null.
"""

from chandlery.indicators.base import Average, Indicator
from chandlery.indicators.bollinger import Bollinger
from chandlery.indicators.ema import Ema
from chandlery.indicators.moving_averages import Crosses, MovingAverages
from chandlery.indicators.neighbours import (
    ContextStart,
    DayEnd,
    LaterCloses,
    NextBar,
    Tail,
)
from chandlery.indicators.rsi import Rsi
from chandlery.indicators.volume_spread import VolumeSpread

__all__ = [
    "Average",
    "Bollinger",
    "ContextStart",
    "Crosses",
    "DayEnd",
    "Ema",
    "Indicator",
    "LaterCloses",
    "MovingAverages",
    "NextBar",
    "Rsi",
    "Tail",
    "VolumeSpread",
]
