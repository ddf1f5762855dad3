"""Generate synthetic customers, products and orders at any scale, for demos and load tests.

Records follow the shop's API schema. Every value is derived from a hash of the seed, the row id and the
field name, so the output is deterministic regardless of partitioning or task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import timestamp_ntz_literal
from shoplake.functions.numbers import from_cents
from shoplake.schemas import MONEY, ORDER_ITEM

FIRST_NAMES = (
    "Adel",
    "Bea",
    "Ciro",
    "Dana",
    "Emre",
    "Freya",
    "Goran",
    "Hana",
    "Imre",
    "Jun",
)
LAST_NAMES = ("Abara", "Brandt", "Costa", "Dahl", "Eze", "Fontan", "Grech", "Holm")
CITIES = ("Northbay", "Eastmere", "Southgate", "Westfold", "Midvale", "Lakeside")
PRODUCT_KINDS = ("Lamp", "Kettle", "Scarf", "Notebook", "Basket", "Candle")
PAYMENT_METHODS = ("credit card", "debit card", "wallet", "cash on delivery")
SHIPPING_METHODS = ("standard", "express", "same day")
ORDER_STATUSES = ("pending", "processing", "completed", "cancelled")
PRODUCT_STATUSES = ("available", "out_of_stock", "discontinued")
SHIPPING_COSTS = (0, 20, 50)
COUNTRY = "Exampleland"
TAX_PERCENT = 15

_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class SampleShop:
    """Synthetic data generator for a shop of the given size. Ids start at 1 and no timestamp is after ``as_of``."""

    spark: SparkSession
    as_of: datetime
    customer_count: int = 100
    product_count: int = 50
    order_count: int = 200
    seed: int = 42

    def customers(self) -> DataFrame:
        """Generate customers who signed up one to three years before ``as_of``."""
        customer_id = F.col("id")
        created_at = self._days_ago("signed_up", 365, 3 * 365)
        return self.spark.range(1, self.customer_count + 1).withColumns(
            {
                **self._contact(customer_id),
                "country": F.lit(COUNTRY),
                "city": self._address(customer_id)["city"],
                "gender": self._one_of("gender", ("female", "male")),
                "birthday": F.date_add(
                    F.lit(date(1970, 1, 1)), self._between("birthday", 0, 35 * 365)
                ),
                "addresses": F.array(self._address(customer_id)),
                "created_at": created_at,
                "updated_at": created_at,
            }
        )

    def products(self) -> DataFrame:
        """Generate products whose cost is 40 to 60% of their price. About half are on sale."""
        category = self._one_of("kind", PRODUCT_KINDS)
        price = self._price(F.col("id"))
        created_at = self._days_ago("listed", 365, 3 * 365)
        is_on_sale = self._between("on_sale", 0, 1) == 1
        return self.spark.range(1, self.product_count + 1).withColumns(
            {
                "name": F.concat_ws(" ", category, "id"),
                "sku": F.format_string("SKU-%08d", "id"),
                "price": price,
                "sale_price": F.when(
                    is_on_sale, _percent_of(price, self._between("sale", 70, 95))
                ),
                "cost_price": _percent_of(price, self._between("cost", 40, 60)),
                "quantity": self._between("stock", 0, 500),
                "status": self._one_of("product_status", PRODUCT_STATUSES),
                "type": F.lit("physical"),
                "weight": self._between("grams", 100, 5000) / 1000,
                "categories": F.array(F.struct(category.alias("name"))),
                "created_at": created_at,
                "updated_at": created_at,
            }
        )

    def orders(self) -> DataFrame:
        """Generate the past year's orders: one to five items, up to 20% discount, tax on the net, and shipping."""
        customer_id = self._between("customer", 1, self.customer_count).cast("long")
        contact = self._contact(customer_id)
        created_at = self._days_ago("placed", 0, 365)
        items = F.transform(
            F.sequence(F.lit(1), self._between("items", 1, 5)), self._item
        )
        amount = F.aggregate(
            "items",
            F.lit(0).cast(MONEY),
            lambda acc, item: (acc + item["total"]).cast(MONEY),
        )
        net_amount = F.col("amount") - F.col("discount_amount")
        orders_df = self.spark.range(1, self.order_count + 1).withColumns(
            {
                "reference_id": F.format_string("ORD-%010d", "id"),
                "status": self._one_of("order_status", ORDER_STATUSES),
                "customer_id": customer_id,
                "customer_name": F.concat_ws(
                    " ", contact["first_name"], contact["last_name"]
                ),
                "customer_email": contact["email"],
                "customer_mobile": contact["mobile"],
                "payment_method": self._one_of("payment", PAYMENT_METHODS),
                "shipping_method": self._one_of("shipping", SHIPPING_METHODS),
                "shipping_address": self._address(customer_id),
                "shipping_cost": self._one_of("shipping", SHIPPING_COSTS).cast(MONEY),
                "items": items,
                "created_at": created_at,
                "updated_at": created_at,
            }
        )
        return (
            orders_df.withColumn("amount", amount)
            .withColumn(
                "discount_amount",
                _percent_of(F.col("amount"), self._between("discount", 0, 20)),
            )
            .withColumn("tax_amount", _percent_of(net_amount, F.lit(TAX_PERCENT)))
            .withColumn(
                "total_amount",
                (net_amount + F.col("tax_amount") + F.col("shipping_cost")).cast(MONEY),
            )
        )

    def _item(self, position: Column) -> Column:
        product_id = self._between(
            "product", 1, self.product_count, F.col("id"), position
        ).cast("long")
        quantity = self._between("quantity", 1, 3, F.col("id"), position)
        price = self._price(product_id)
        total = (price * quantity).cast(MONEY)
        return F.struct(product_id, quantity, price, total).cast(ORDER_ITEM)

    def _price(self, product_id: Column) -> Column:
        return from_cents(self._between("price", 5_000, 100_000, product_id)).cast(
            MONEY
        )

    def _contact(self, customer_id: Column) -> dict[str, Column]:
        return {
            "first_name": self._one_of("first_name", FIRST_NAMES, customer_id),
            "last_name": self._one_of("last_name", LAST_NAMES, customer_id),
            "email": F.format_string("customer%d@shop.example", customer_id),
            "mobile": F.format_string("+999%09d", customer_id),
        }

    def _address(self, customer_id: Column) -> Column:
        return F.struct(
            F.format_string(
                "%d Market Street", self._between("house", 1, 999, customer_id)
            ).alias("address"),
            self._one_of("city", CITIES, customer_id).alias("city"),
            F.lit(COUNTRY).alias("country"),
            self._between("postal_code", 10_000, 99_999, customer_id)
            .cast("string")
            .alias("postal_code"),
        )

    def _between(self, field: str, low: int, high: int, *keys: Column) -> Column:
        """Hash the seed, ``field`` and ``keys`` (default: the row id) to an integer in ``[low, high]``."""
        hash_value = F.xxhash64(F.lit(self.seed), F.lit(field), *(keys or ["id"]))
        return (F.pmod(hash_value, F.lit(high - low + 1)) + low).cast("int")

    def _one_of(self, field: str, choices: Sequence, *keys: Column) -> Column:
        return F.get(
            F.lit(list(choices)), self._between(field, 0, len(choices) - 1, *keys)
        )

    def _days_ago(self, field: str, min_days: int, max_days: int) -> Column:
        seconds = self._between(
            field, min_days * _SECONDS_PER_DAY, max_days * _SECONDS_PER_DAY
        )
        return F.timestamp_add("SECOND", -seconds, timestamp_ntz_literal(self.as_of))


def _percent_of(amount: Column, percent: Column) -> Column:
    return (amount * percent / 100).cast(MONEY)
