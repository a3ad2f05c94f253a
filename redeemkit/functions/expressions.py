"""Column expressions used by the feature and report jobs.

All are built-in Spark expressions, so they never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rate used for a coupon whose discount text is missing.
DEFAULT_DISCOUNT_RATE = 0.91
# Distance class used when the customer-to-shop distance is unknown.
DEFAULT_DISTANCE = 5
# A redemption counts as quick when the purchase comes at most this many days
# after the receipt.
QUICK_DAYS = 15
# Cap of the plain-purchase to coupon-use ratio.
RATIO_CAP = 100.0

_OUTER_SPACE = r"^[ \t\n\r]+|[ \t\n\r]+\z"
_NUMBER = r"([0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_RATIO = rf"^{_NUMBER}:{_NUMBER}\z"
_PLAIN_NUMBER = rf"^[+-]?{_NUMBER}\z"
# Two whole numbers whose quotient a long can round.
_SHORT_RATIO = r"^[1-9][0-9]{0,8}:[0-9]{1,9}\z"
# Digits of a whole number that leave room for the sums in ``_hundredths``.
_DIGITS = 35
# Longer numbers are compared in pieces of this many digits.
_PIECE = 15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    Spark otherwise copies the whole expression into each place, and the
    generated code of nested uses soon grows too large to compile.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def redemption_lag(received, purchased) -> Column:
    """Calendar days from receipt to purchase (negative if the purchase came first)."""
    return F.datediff(_col(purchased), _col(received))


def _at_least(x: Column, y: Column, times_x: Column, times_y: Column) -> Column:
    """Whether ``times_x * x >= times_y * y`` for whole numbers of any length, given as digits.

    The difference is summed piece by piece from the front.  Once it is so far
    from zero that later pieces can't turn its sign, it is held there.
    """
    far = F.lit(str(10 ** 19)).cast("decimal(38,0)")
    pieces = F.ceil(F.greatest(F.length(x), F.length(y)) / _PIECE).cast("int")

    def piece(digits: Column, i: Column) -> Column:
        padded = F.lpad(digits, pieces * _PIECE, F.lit("0"))
        return F.substr(padded, i * _PIECE + 1, F.lit(_PIECE)).cast("decimal(15,0)")

    def add(total: Column, i: Column) -> Column:
        both = total * F.lit(10 ** _PIECE) + (piece(x, i) * times_x - piece(y, i) * times_y)
        return F.greatest(F.least(both, far), -far).cast("decimal(38,0)")

    start = F.lit(0).cast("decimal(38,0)")
    return F.aggregate(F.sequence(F.lit(0), pieces - 1), start, add) >= 0


def _hundredths(x: Column, y: Column, a: Column, b: Column, exact: Column) -> Column:
    """|x - y| / x in hundredths, rounded half up, with the sign of x - y.

    ``a`` and ``b`` are the leading digits of x and y.  If these aren't all
    (not ``exact``), their quotient may be one off, which a comparison of the
    complete numbers settles.
    """
    sign = F.signum((a - b).cast("double")).cast("int")
    near = F.call_function("div", F.abs(a - b) * 200 + a, a * 2)

    def reached(n: Column) -> Column:  # 200 * |x - y| + x >= 2 * n * x
        return _at_least(x, y, (sign * 200 + 1 - n * 2).cast("decimal(19,0)"), (sign * 200).cast("decimal(4,0)"))

    settled = let(near, lambda n: F.when(reached(n + 1), n + 1).when(reached(n), n).otherwise(n - 1))
    return sign * F.when(exact, near).otherwise(settled)


def _one_minus_quotient(spend: Column, save: Column) -> Column:
    """1 - save / spend, rounded half up to two decimals, for two plain decimal
    numbers given as text; null when spend is zero.

    Both are scaled to whole numbers by the same power of ten, so the rounding
    sees the exact values, whatever their number of digits.
    """
    def fraction(number: Column) -> Column:
        return F.regexp_extract(number, r"\.([0-9]*)\z", 1)

    def digits(number: Column, places: Column) -> Column:
        return F.ltrim(F.concat(F.substring_index(number, ".", 1), F.rpad(fraction(number), places, F.lit("0"))),
                       F.lit("0"))

    def leading(number: Column, dropped: Column) -> Column:
        kind = f"decimal({_DIGITS},0)"
        return F.coalesce(F.left(number, F.length(number) - dropped).try_cast(kind), F.lit(0).cast(kind))

    def rounded(n: Column) -> Column:
        x, y, a, b, exact = (n[name] for name in ("x", "y", "a", "b", "exact"))
        wide = F.abs(a - b).cast("double") >= a.cast("double") * 1e15
        rough = 1 - save.cast("double") / spend.cast("double")
        return F.when(x != "", F.when(wide, rough).otherwise(_hundredths(x, y, a, b, exact) / 100))

    def with_leading(n: Column) -> Column:
        dropped = F.greatest(F.length(n["x"]), F.length(n["y"]), F.lit(_DIGITS)) - _DIGITS
        return let(dropped, lambda d: F.struct(n["x"].alias("x"), n["y"].alias("y"), leading(n["x"], d).alias("a"),
                                               leading(n["y"], d).alias("b"), (d == 0).alias("exact")))

    places = F.greatest(F.length(fraction(spend)), F.length(fraction(save)))
    whole = let(places, lambda p: F.struct(digits(spend, p).alias("x"), digits(save, p).alias("y")))
    return let(let(whole, with_leading), rounded)


def _one_minus_short_quotient(text: Column) -> Column:
    """``_one_minus_quotient`` for a text that is a ``_SHORT_RATIO``."""
    spend, save = (F.substring_index(text, ":", side).try_cast("long") for side in (1, -1))
    hundredths = F.call_function("div", F.abs(spend - save) * 200 + spend, spend * 2)
    return F.when(save > spend, -hundredths).otherwise(hundredths) / 100


def discount_rate(discount, default: float = DEFAULT_DISCOUNT_RATE) -> Column:
    """Share of the price paid after the discount.

    * missing text -> ``default``;
    * outer ASCII white space is ignored;
    * ``x:y`` (spend x, save y, plain decimal numbers, ASCII colon) ->
      ``1 - y/x`` rounded half up to two decimals on the exact decimal
      value, so ``200:5`` gives 0.98; a zero spend gives null;
    * a lone, optionally signed, decimal number -> that number, unrounded;
    * anything else (junk words, a full-width colon, repeated exports) -> null.

    The usual texts are told apart first, as the exact rules for numbers of any
    length take far more time.
    """
    def parsed(text: Column) -> Column:
        sides = F.struct(F.regexp_extract(text, _RATIO, 1).alias("spend"), F.regexp_extract(text, _RATIO, 2).alias("save"))
        ratio = let(sides, lambda side: _one_minus_quotient(side["spend"], side["save"]))
        return F.when(text.rlike(_RATIO), ratio).when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))

    text = _col(discount)
    return (F.when(text.isNull(), F.lit(default))
            .when(text.rlike(_SHORT_RATIO), _one_minus_short_quotient(text))
            .when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))
            .otherwise(let(F.regexp_replace(text, _OUTER_SPACE, ""), parsed)))


def spend_threshold(discount) -> Column:
    """The amount to spend where ``discount_rate`` reads ``x:y``, else null."""
    text = F.regexp_replace(_col(discount), _OUTER_SPACE, "")
    return F.when(text.rlike(_RATIO), F.regexp_extract(text, _RATIO, 1).cast("double"))


def discount_kind(discount) -> Column:
    """'ratio' for ``x:y`` text, 'rate' for a lone number, 'missing' for no
    text and 'unparsable' for anything else, by the rules of ``discount_rate``."""
    text = F.regexp_replace(_col(discount), _OUTER_SPACE, "")
    return (F.when(_col(discount).isNull(), F.lit("missing"))
            .when(text.rlike(_RATIO), F.lit("ratio"))
            .when(text.rlike(_PLAIN_NUMBER), F.lit("rate"))
            .otherwise(F.lit("unparsable")))


def impute_distance(distance, default: int = DEFAULT_DISTANCE) -> Column:
    """Distance class, with unknown distances set to ``default``."""
    return F.coalesce(_col(distance), F.lit(default)).cast("int")


def safe_ratio(numerator, denominator) -> Column:
    """``a / b`` as a double, 0 when the divisor is 0 (or either side is null)."""
    return F.coalesce(F.try_divide(_col(numerator).cast("double"), _col(denominator)),
                      F.lit(0.0))


def capped_ratio(numerator, denominator, cap: float = RATIO_CAP) -> Column:
    """``min(a / b, cap)``; 0 when ``a`` is 0 and ``cap`` when only ``b`` is 0."""
    a, b = _col(numerator), _col(denominator)
    return (F.when(a == 0, F.lit(0.0))
            .when(b == 0, F.lit(float(cap)))
            .otherwise(F.least(a.cast("double") / b, F.lit(float(cap)))))


def threshold_flag(value, threshold) -> Column:
    """1 when ``value`` is strictly above ``threshold``, else 0 (null stays null)."""
    return (_col(value) > threshold).cast("int")


def purchase_label(purchase_date, label_start, within_days: int | None = None,
                   received_date=None) -> Column:
    """Outcome label of a sampled row.

    By default 1 when a purchase happened on or after ``label_start`` (plain
    purchases included), else 0.  With ``within_days`` the label instead
    means "coupon used within that many days of its receipt".
    """
    purchased = _col(purchase_date)
    if within_days is None:
        hit = purchased >= F.lit(label_start)
    else:
        lag = redemption_lag(received_date, purchased)
        hit = (lag >= 0) & (lag <= within_days)
    return F.when(hit, 1).otherwise(0).cast("int")
