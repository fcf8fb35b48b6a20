"""The paid add-on features tracked in subscription history.

Names as they appear in the feature JSON text, in report order. The last
one, ``sms_number``, is flagged but never listed as a change.
"""

FEATURES = (
    "marketing", "booking_widget", "time_tracking", "service_agreements", "employee_default_report",
    "additional_employee", "hide_time_tracking_card", "old_mobile_billing", "tags_report",
    "unlimited_employees", "add_employee", "stripe_terminal", "employee_custom_report", "quickbooks",
    "employee_time_tracking", "zapier", "employee_report", "inter_company_chat", "employee_live_map",
    "mobile_intercom_support", "intercom", "sms_number",
)

# Features whose name is part of a longer one that must not count as a match.
SHADOWED_BY = {"intercom": "mobile_intercom_support"}

# Features whose changes are not reported.
UNLISTED_CHANGES = ("sms_number",)
