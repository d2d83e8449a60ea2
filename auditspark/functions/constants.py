"""Event-type lists and patterns the queries share.

These are the platforms' own type names; the lists must match them exactly.
"""

# Failed authentication types: activity feed, then audit feed.
FAILED_AUTH_ACTIVITY = ("sso_login_failed", "magic_link_login_failed", "social_login_failed")
FAILED_AUTH_AUDIT = ("login.failed", "logout.failed")
FAILED_AUTH = FAILED_AUTH_ACTIVITY + FAILED_AUTH_AUDIT

# The shorter list used by the failed-login burst detection.
LOGIN_BURST = ("sso_login_failed", "magic_link_login_failed", "login.failed")

# API key creation, update and deletion: activity feed, then audit feed.
KEY_LIFECYCLE_ACTIVITY = (
    "api_key_created",
    "api_key_updated",
    "admin_api_key_created",
    "admin_api_key_updated",
    "admin_api_key_deleted",
    "platform_api_key_created",
    "platform_api_key_updated",
    "scoped_api_key_deleted",
    "scoped_api_key_updated",
)
KEY_LIFECYCLE_AUDIT = ("api_key.created", "api_key.updated", "api_key.deleted")
KEY_LIFECYCLE = KEY_LIFECYCLE_ACTIVITY + KEY_LIFECYCLE_AUDIT

# API key creation on either platform.
KEY_CREATED = ("admin_api_key_created", "platform_api_key_created", "api_key.created")

# Compliance posture changes.
POSTURE = (
    "org_compliance_api_settings_updated",
    "audit_log_export_started",
    "audit_log_export_accessed",
)

# The compliance API access event every log poll leaves behind.
COMPLIANCE_ACCESS = "compliance_api_accessed"

# Unanchored, case-sensitive patterns on the event type.
ACCESS_CONFIG = r"(sso_|ip_allowlist)"
ADMIN = r"(api_key|service_account|user|role|invite)\."
FOLLOW_UP = r"(api_key|workspace|skill)_"
CHAT_ACTIVITY = "claude_chat_"

# Card-number shape, SSN shape and access secrets in message text.
CARD = r"\b\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}\b"
SSN = r"\b\d{3}-\d{2}-\d{4}\b"
AWS_ACCESS_KEY = r"AKIA[0-9A-Z]{16}"
GITHUB_TOKEN = r"ghp_[A-Za-z0-9]{36}"
REDACTION_PATTERNS = (CARD, SSN, AWS_ACCESS_KEY, GITHUB_TOKEN)
REDACTED = "[REDACTED]"
SECRET_PREFIXES = ("AKIA", "ghp_")

# Feed keys. ``vendor`` holds the feed, not the company.
ACTIVITY = "anthropic"
CHATS = "anthropic_chats"
AUDIT = "openai"
LOGS = "openai_conversations"
FEEDS = (ACTIVITY, CHATS, AUDIT, LOGS)

# Data classes and their default retention in days (0 keeps everything).
FEED_CLASS = {ACTIVITY: "Internal", AUDIT: "Internal", CHATS: "Restricted", LOGS: "Restricted"}
RETENTION_DAYS = {"Internal": 365, "Restricted": 90}

# Telemetry resource tags and the attributes scrubbed before storage.
TELEMETRY_TAGS = {"_vendor": "anthropic", "_product": "claude_cowork"}
SCRUBBED_ATTRIBUTES = (
    "http.request.header.authorization",
    "http.request.header.proxy_authorization",
)

# Security questions answered by type presets; a trailing '*' is a prefix match.
SOC_TOPICS = {
    "logins": ("sso_login_*", "magic_link_login_*", "login.succeeded", "login.failed"),
    "sso_scim": ("org_sso_*", "scim.*", "sso_user.*"),
    "compliance_access": ("admin_api_key_*", "org_compliance_api_settings_updated"),
    "rate_limits": ("platform_workspace_rate_limit_updated", "rate_limit.updated"),
    "file_downloads": ("platform_file_content_downloaded",),
    "api_keys": ("admin_api_key_created", "platform_api_key_created", "api_key.created"),
}

# Delivery limits.
FLUSH_SIZE = 1000
HTTP_BATCH_BYTES = 4 * 1024 * 1024
OVERLAP_SECONDS = 300
FIRST_RUN_LOOKBACK_MINUTES = 60
