"""Shop-specific vocabularies for identifying products. Product and family keys depend on every entry."""

# Placeholder SKUs that staff enter for unrelated small goods.
GENERIC_SKUS = (
    "sticker",
    "stickers",
    "greeting card",
    "greeting-card",
    "greeting_card",
    "card",
    "cards",
    "patch",
    "patches",
    "pin",
    "pins",
    "magnet",
    "magnets",
    "tote bag",
    "tote-bag",
    "tote_bag",
    "tote",
    "decal",
    "decal sticker",
)

# The same placeholders as they appear when used as a full product name.
GENERIC_NAMES = tuple(
    word for word in GENERIC_SKUS if "-" not in word and "_" not in word
)

# SKU suffixes of the current size range, smallest first. Titles are propagated in this order.
CATALOG_SIZES = ("xs", "s", "m", "l", "xl", "2xl", "3xl", "4xl", "5xl")

# Matches a stray size prefix in a catalog title, as in 'Size M - Moon Tee'.
TITLE_SIZE_PREFIX = r"(?iu)\Asize[ \t\n\f\r]+[a-z0-9]+[ \t\n\f\r]*-[ \t\n\f\r]*"

# All size suffixes seen in sold SKUs, including the typo '3xk'.
SKU_SIZES = tuple("xxs xs s m l xl xxl 2x 2xl 3x 3xl 4x 4xl 5x 5xl 6x 6xl 3xk".split())

# Size suffixes of slugified product names.
NAME_SIZES = tuple(
    "xx_small x_small small medium large x_large xx_large xxx_large "
    "1x 2x 3x 4x 1x_large 2x_large 3x_large 4x_large xxs xs xl xxl 2xl 3xl 4xl".split()
)

# Suffixes indicating that a size was not stripped from a family key.
RESIDUAL_SIZES = tuple(
    "xx_small x_small small medium large x_large xx_large xxx_large xl xxl xxxl "
    "1x 2x 3x 4x 5x 6x 1x_large 2x_large 3x_large 4x_large 5x_large 6x_large "
    "2xl 3xl 4xl 5xl 6xl".split()
)

# Phrases in the names of goods that are often sold under a generic SKU.
SMALL_GOODS_PHRASES = ("sticker", "greeting card")
