"""Column helpers for the store's business rules.

Each helper returns a Spark ``Column`` built from built-in functions, so every
rule runs inside whole-stage code generation. The three channel rules are
deliberately different: an untagged visit referred by a search engine is
``gsearch`` under :func:`resolved_channel`, ``Direct`` under
:func:`source_channel` and the referrer URL itself under :func:`raw_channel`.
Each report uses the rule its definition names.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operand type for exact division: wide enough for money sums and row counts,
# narrow enough that Spark keeps 18 decimal places in the quotient.
_DIVISION_OPERAND = "decimal(20,2)"

# Full English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# English weekday names, Sunday first, as Spark's dayofweek numbers them.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Funnel stage URLs: the home page, the product listing (product pages are
# matched by prefix), the checkout steps and the order confirmation page.
HOME_URL = "/home"
PRODUCTS_URL = "/products"
PRODUCT_PAGE_PREFIX = "/the-"
CHECKOUT_URLS = ("/cart", "/shipping", "/billing", "/billing-2")
COMPLETED_URL = "/thank-you-for-your-order"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """``numerator / denominator`` as a decimal rounded half away from zero.

    NULL when the divisor is 0 or either side is NULL. Both sides are decimals,
    so the quotient is exact to 18 places before the single rounding step;
    ``long / long`` would be a double and ANSI ``/`` would fail on zero.
    """
    quotient = F.try_divide(
        _col(numerator).cast(_DIVISION_OPERAND), _col(denominator).cast(_DIVISION_OPERAND)
    )
    return F.round(quotient, scale).cast(f"decimal(38,{scale})")


def exact_ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """As :func:`ratio`, for products of counts, which can have up to 38 digits.

    The numerator has at most ``scale`` decimal places, the denominator none and
    is not negative. The quotient is rounded in whole numbers, so only once.
    """
    n, d = _col(numerator), _col(denominator).cast("decimal(38,0)")
    twice = (F.abs(n) * F.lit(2 * 10**scale)).cast("decimal(38,0)")
    units = F.when(d != 0, F.call_function("div", twice + d, d * 2))
    return (F.when(n < 0, -units).otherwise(units) * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(38,{scale})")


def percent_text(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * numerator / denominator`` to two places followed by ``%``.

    A two-place decimal printed as text, such as ``62.07%``; NULL stays NULL.
    """
    return F.concat(ratio(_col(numerator) * 100, denominator, 2).cast("string"), F.lit("%"))


def resolved_channel(source: Column | str = "utm_source", referer: Column | str = "http_referer") -> Column:
    """Acquisition channel: the tagged source, else a channel read from the referrer.

    Untagged visits: no referrer is ``Direct``; a referrer containing
    ``gsearch``, ``bsearch`` or ``social`` (case-sensitive, first match wins)
    is ``gsearch``, ``bsearch`` or ``socialbook``; any other referrer,
    including an empty one, is ``Other``.
    """
    ref = _col(referer)
    from_referer = (
        F.when(ref.isNull(), F.lit("Direct"))
        .when(ref.contains("gsearch"), F.lit("gsearch"))
        .when(ref.contains("bsearch"), F.lit("bsearch"))
        .when(ref.contains("social"), F.lit("socialbook"))
        .otherwise(F.lit("Other"))
    )
    return F.coalesce(_col(source), from_referer)


def source_channel(source: Column | str = "utm_source") -> Column:
    """The tagged source as stored, or ``Direct`` when untagged."""
    return F.coalesce(_col(source), F.lit("Direct"))


def raw_channel(source: Column | str = "utm_source", referer: Column | str = "http_referer") -> Column:
    """The tagged source, else the whole referrer URL, else lower-case ``direct``."""
    return F.coalesce(_col(source), _col(referer), F.lit("direct"))


def customer_type(flag: Column | str = "is_repeat_session") -> Column:
    """``New Customer`` for 0, ``Repeat Customer`` for 1, NULL for anything else."""
    f = _col(flag)
    return F.when(f == 0, F.lit("New Customer")).when(f == 1, F.lit("Repeat Customer"))


def is_home(url: Column | str = "pageview_url") -> Column:
    return _col(url) == HOME_URL


def is_product(url: Column | str = "pageview_url") -> Column:
    u = _col(url)
    return (u == PRODUCTS_URL) | u.startswith(PRODUCT_PAGE_PREFIX)


def is_checkout(url: Column | str = "pageview_url") -> Column:
    return _col(url).isin(*CHECKOUT_URLS)


def is_completed(url: Column | str = "pageview_url") -> Column:
    return _col(url) == COMPLETED_URL


FUNNEL_STAGES = (
    ("home", is_home),
    ("product", is_product),
    ("checkout", is_checkout),
    ("completed", is_completed),
)


def sunday_week(ts: Column | str) -> Column:
    """Week of the year, 0 to 53, with weeks starting on Sunday.

    Days before the year's first Sunday are week 0. ``dayofweek`` is 1 on
    Sunday, so ``dayofyear + 7 - dayofweek`` reaches a multiple of 7 exactly on
    each Sunday. ISO ``weekofyear`` would number weeks differently.
    """
    t = _col(ts)
    return F.floor((F.dayofyear(t) + 7 - F.dayofweek(t)) / 7).cast("int")


def month_name(ts: Column | str) -> Column:
    """Full English month name, computed from the month number.

    Looked up rather than formatted, so the session time zone cannot shift it.
    """
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.element_at(names, F.month(_col(ts)))


def year_text(ts: Column | str) -> Column:
    """Four-digit calendar year as text, such as ``2013``."""
    return F.lpad(F.year(_col(ts)).cast("string"), 4, "0")


def calendar_date(ts: Column | str) -> Column:
    """The calendar date of a time, with no time-zone conversion."""
    return F.to_date(_col(ts))


def entry_url(url: Column | str) -> Column:
    """A URL cut before its first comma, as a comma-joined page list would cut it."""
    return F.substring_index(_col(url), ",", 1)
