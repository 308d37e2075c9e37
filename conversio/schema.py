"""Names shared by the session jobs: the funnel features, the funnel chain and the label."""

# Candidate features of a session, in the order a feature table lists them.
FUNNEL_FEATURES = [
    "traffic_source",
    "device",
    "prior_purchaser",
    "used_search",
    "applied_filters",
    "added_to_cart",
    "reached_checkout",
    "viewed_shipping",
]

# The steps of the shopping funnel; consecutive present steps are linked in the network.
FUNNEL_CHAIN = [
    "traffic_source",
    "used_search",
    "applied_filters",
    "added_to_cart",
    "reached_checkout",
]

# Text categories that are trimmed and lower-cased on entry.
TEXT_CATEGORIES = ["traffic_source", "device"]

TARGET = "intent"

# The visit table carries the same record under other names: visit column to session column.
VISIT_TO_SESSION = {
    "search_use": "used_search",
    "purchase_history": "prior_purchaser",
    "filtering_actions": "applied_filters",
    "basket_activity": "added_to_cart",
    "checkout_behaviour": "reached_checkout",
    "shipping_research": "viewed_shipping",
}

# Evidence variables of the collider network fitted on visits.
COLLIDER_EVIDENCE = ["search_use", "filtering_actions", "basket_activity", "checkout_behaviour"]
