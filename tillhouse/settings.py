"""Point-of-sale system codes and the shop's business rules."""

from dataclasses import dataclass
from decimal import Decimal

# Unit costs exclude VAT; prices and receipt amounts include it.
VAT_FACTOR = Decimal("1.18")

# Payment types, and the account code that marks a payment row as a non-payment.
CASH_PAYMENT = 1
CREDIT_PAYMENT = 3
NON_PAYMENT_ACCOUNT = "2"

# The stock account for the shop's own inventory.
OWN_STOCK_CARD = 11
OWN_STOCK_GROUP = 3

# Time-clock movement codes; 91 and 92 are manual entries.
CLOCK_IN_CODES = (1, 91)
CLOCK_OUT_CODES = (2, 92)
MANUAL_PUNCH_CODES = (91, 92)
PUNCH_CODES = (1, 2, 91, 92)

# Friday and Saturday (Sunday = 0).
WEEKEND_DAYS = (5, 6)

SHOP_TIME_ZONE = "Europe/Athens"


@dataclass(frozen=True)
class StockPolicy:
    """Thresholds for deriving stock status, velocity band and reorder quantity from stock and 30-day sales."""

    at_risk_below_days: int = 7
    overstock_above_days: int = 90
    fast_from_qty: int = 150
    medium_from_qty: int = 30
    lead_time_days: int = 7
    order_up_to_days: int = 28


DEFAULT_STOCK_POLICY = StockPolicy()
