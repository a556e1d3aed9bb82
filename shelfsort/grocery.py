"""The built-in grocery taxonomy, used by default when the caller does not provide one."""

from __future__ import annotations

from shelfsort.functions.labels import SCORED_LABELS
from shelfsort.taxonomy import Adjustment, Exclusion, Taxonomy, keywords_from_lists

# Super-category definitions. Prototypes are built from this text, so editing it changes scores.
DEFINITIONS = {
    "Food": (
        "All edible goods for household nourishment: cereals, meat, fish, milk, dairy, eggs, oils, "
        "fats, fruits, nuts, vegetables, sugar, confectionery, desserts, sauces, condiments, "
        "spices, and culinary herbs."
    ),
    "Drinks": (
        "All beverages purchased by the household, whether consumed at home or elsewhere, "
        "including alcoholic and non-alcoholic drinks."
    ),
    "Home Care": (
        "Household cleaning/maintenance products and related non-personal-use consumables such as "
        "detergents, bleaches, disinfectants, laundry products, floor/window cleaners, drain "
        "products, household gloves, cleaning tools, garbage/storage bags, disposable household "
        "items, and similar household-use utility products."
    ),
    "Personal Care": (
        "Personal hygiene, grooming, beauty, and body-care products and tools: soaps, oral care, "
        "shaving products, deodorants, skincare, haircare, cosmetics, and personal hygiene "
        "articles."
    ),
    "Other": (
        "Use only when the category does not belong to Food, Drinks, Home Care, or Personal Care."
    ),
}

# Default keywords per label. Common misspellings are included, and "ice cream" counts twice.
KEYWORDS = {
    "Food": [
        "bread",
        "bagel",
        "biscuit",
        "crisps",
        "extruded snack",
        "toast",
        "snack",
        "granola",
        "macaroon",
        "cereal",
        "meal",
        "dish",
        "turkey",
        "fruit",
        "veggie",
        "vegetable",
        "frozen vegetable",
        "dairy",
        "milk",
        "butter",
        "cream",
        "yoghurt",
        "yogurt",
        "tuna",
        "chicken",
        "meat",
        "pate",
        "hamburguers",
        "burger",
        "chocolate",
        "sugar",
        "ice cream",
        "salad dressing",
        "olive oil",
        "empanada",
        "candy",
        "eggs",
        "ice cream",
    ],
    "Drinks": [
        "drink",
        "beverage",
        "juice",
        "veggie juice",
        "tea",
        "coffee",
        "coffe",
        "water",
        "soda",
        "cola",
        "alcohol",
        "beer",
        "wine",
        "distilled",
        "rtd",
        "hot chocolate",
        "sport drink",
        "mate cocido",
    ],
    "Home Care": [
        "detergent",
        "bleach",
        "cleaner",
        "cleaners",
        "cleaning",
        "disinfect",
        "disinfectant",
        "drain",
        "declog",
        "laundry",
        "additive",
        "floor",
        "scrubber",
        "steel scrubber",
        "sponge",
        "steel wool",
        "storage bag",
        "plastic storage bag",
        "plastic bag",
        "garbage bag",
        "candle",
        "scented candle",
        "insect repellent",
        "repellent",
        "insecticide",
        "batteries",
        "gloves",
    ],
    "Personal Care": [
        "soap",
        "toothpaste",
        "deodorant",
        "shampoo",
        "conditioner",
        "hair",
        "kit",
        "face care",
        "face",
        "skin care",
        "nail",
        "treatment",
        "shaving",
        "epilator",
        "incontinence",
        "body wash",
    ],
}

# Exclusion rules for totals, catch-all names and pet products, with the reported confidence and
# reason for each.
EXCLUSIONS = (
    Exclusion(
        "upper_name", ("TOTAL MARKET", "TOTAL", "MISC", "OTHERS"), 0.95, "negative_term"
    ),
    Exclusion(
        "word", ("pet", "pets", "animal", "animals"), 0.93, "strong_other_pattern"
    ),
)

# Substring rules that boost or penalize a label's score, applied in order.
ADJUSTMENTS = (
    Adjustment("add", "Drinks", 0.6, ("drink", "beverage")),
    Adjustment("add", "Drinks", 0.8, ("rtd",)),
    Adjustment("add", "Drinks", 0.55, ("juice", "tea", "coffe", "hot chocolate")),
    Adjustment("add", "Drinks", 0.8, ("milk",), also_any_of=("drink", "beverage")),
    Adjustment(
        "add",
        "Personal Care",
        0.7,
        ("hair", "nail", "face", "skin", "incontinence", "shav", "deodor"),
    ),
    Adjustment("multiply", "Food", 0.5, ("pet",)),
)

GROCERY = Taxonomy(
    labels=SCORED_LABELS,
    definitions=DEFINITIONS,
    keywords=keywords_from_lists(KEYWORDS),
    exclusions=EXCLUSIONS,
    adjustments=ADJUSTMENTS,
)
