"""Constants defined by the data contracts with the mail provider and the response feed consumer."""

from datetime import date

# Event and delivery types, using the provider's spelling.
SEND = "send"
OPEN = "open"
VIEW = "view"
CLICK = "click"
CONVERSION = "conversion"
BOUNCE = "bounce"
UNSUBSCRIBE = "unsubscribe"
FORWARD = "forwardtoafriend"

EVENT_TYPES = (SEND, OPEN, CLICK, BOUNCE, UNSUBSCRIBE)
LOADED_TYPES = (*EVENT_TYPES, FORWARD)
PROVIDER_TYPES = (*LOADED_TYPES, VIEW, CONVERSION)

# Provider bounce types that indicate a permanent delivery failure.
HARD_BOUNCE_TYPES = ("conn_perm", "sub_perm", "content_perm")

# The recipient type whose ID is a contact ID.
SUBSCRIBER = "subscriber"

# Action code and description written to the response feed for each type.
ACTIONS = {
    SEND: ("SE", "Sent"),
    OPEN: ("OP", "Open"),
    CLICK: ("CL", "Click"),
    BOUNCE: ("HB", "Hard Bounce"),
    UNSUBSCRIBE: ("OO", "Opt Out"),
    FORWARD: ("FR", "Forward"),
}

# Placeholder email address for contacts unknown to the provider.
NOT_FOUND = "NOT FOUND"

# Maps each contact column to the ID of the provider custom field that populates it.
CAMPAIGN_FIELDS = {
    "campaign_cd": "f_campaign",
    "cell_cd": "f_cell",
    "rundate": "f_rundate",
}

# Event timestamps before this date are invalid and come from unset clocks.
EARLIEST_DAY = date(2000, 1, 1)

# Composite key identifying one email: its recipient, its content and the delivery batch it was sent in.
MAIL_KEY = ("contact_id", "message_id", "delivery_id")
