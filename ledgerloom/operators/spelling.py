"""Products meant by misspelt names: all names within two edits, without comparing every pair.

A name of the catalog is cut into three pieces. Two edits leave at least one piece whole, moved by no
more than the edits beside it, so a typed name shares (length, piece number, piece) with every name
within two edits of it, at one of about twenty places. Names must also have the same digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import name_key

MOST_EDITS = 2
PIECES = MOST_EDITS + 1


def digits(name: Column) -> Column:
    """The decimal digits of a name in order."""
    return F.regexp_replace(name, r"\P{Nd}+", "")


#: Where a piece of a name may stand in a typed name within two edits: how much longer the typed name is,
#: the piece's number, and how far it has moved. At most ``number`` edits lie before it, the rest after it.
PLACES = [(longer, number, moved)
          for longer in range(-MOST_EDITS, MOST_EDITS + 1) for number in range(PIECES)
          for moved in range(max(-number, longer - MOST_EDITS + number), min(number, longer + MOST_EDITS - number) + 1)]


def key_of(name: Column, size: Column, number: Column, moved: Column) -> Column:
    """The piece of ``name`` where a name of ``size`` characters has its piece ``number``, moved; NULL outside."""
    start = F.floor(size * number / PIECES)
    length = F.floor(size * (number + 1) / PIECES) - start
    inside = (size > 0) & (start + moved >= 0) & (start + moved + length <= F.length(name))
    return F.when(inside, F.struct(size.alias("size"), number.alias("number"), F.substr(name, start + moved + 1, length).alias("piece")))


def catalog_names(products: DataFrame) -> DataFrame:
    """The distinct name keys of each store's products, with the lowest product id."""
    names = F.explode(F.array(name_key(F.col("product_name")), name_key(F.col("product_name_ar"))))
    return (products.where(F.col("store_id").isNotNull()).select("store_id", "id", names.alias("name"))
            .where(F.col("name") != "").groupBy("store_id", "name").agg(F.min("id").alias("product_ref_id")))


def own_pieces(names: DataFrame) -> DataFrame:
    """Each name with the key of every piece of its own."""
    name = F.col("name")
    keys = F.transform(F.array(*map(F.lit, range(PIECES))), lambda number: key_of(name, F.length(name), number, F.lit(0)))
    return names.select("*", digits(name).alias("digits"), F.explode(keys).alias("key"))


def shared_pieces(typed: DataFrame) -> DataFrame:
    """Each typed name with every piece that a name within two edits may share with it."""
    name = F.col("typed_name")
    places = F.array(*[F.array(*map(F.lit, place)) for place in PLACES])
    keys = F.transform(places, lambda p: key_of(name, F.length(name) - p[0], p[1], p[2]))
    return typed.select("*", digits(name).alias("digits"), F.explode(F.array_distinct(F.array_compact(keys))).alias("key"))


def match_misspelt_products(typed: DataFrame, products: DataFrame) -> DataFrame:
    """Adds ``product_ref_id`` and ``distance``: the store's product with the nearest name within two edits.

    ``typed``: store_id and typed_name beside other columns. Case counts, names with other digits don't
    fit, the lowest id wins a tie. Without a fitting product both are NULL. Each distinct name is
    looked up once.
    """
    distinct = typed.select("store_id", "typed_name").distinct()
    pairs = (shared_pieces(distinct).join(own_pieces(catalog_names(products)), ["store_id", "digits", "key"])
             .select("store_id", "typed_name", "name", "product_ref_id"))
    distance = F.levenshtein("typed_name", "name", MOST_EDITS)
    nearest = (pairs.withColumn("distance", distance).where(F.col("distance") >= 0)
               .groupBy("store_id", "typed_name").agg(F.min(F.struct("distance", "product_ref_id")).alias("best")))
    return (typed.join(nearest, ["store_id", "typed_name"], "left")
            .select(*[typed[c] for c in typed.columns], "best.product_ref_id", "best.distance"))
