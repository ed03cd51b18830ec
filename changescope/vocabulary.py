"""Domain constants for repositories: column names, categories, change types and materiality levels."""

REPO_ID_COL = "github_repo_id"
DATE_COL = "observed_date"

# Columns that label a repository in events, gaps and reports.
LABEL_COLUMNS = ("repo_full_name", "category", "priority")

# Attributes that define a repository's state. Counters and releases are excluded because they change too often.
STATE_COLUMNS = (
    "api_full_name",
    "license_spdx",
    "is_archived",
    "is_disabled",
    "is_fork",
    "default_branch",
    "description",
    "homepage",
    "primary_language",
    "category",
    "priority",
    "topics",
)

# Allowed and default values for watchlist entries.
DEFAULT_CATEGORY = "unclassified"
DEFAULT_PRIORITY = "normal"
ASSIGNED_CATEGORIES = (
    "coding-agents",
    "mcp-servers",
    "skills-and-plugins",
    "eval-harnesses",
    "orchestration",
    "model-serving",
)
CATEGORIES = (*ASSIGNED_CATEGORIES, DEFAULT_CATEGORY)
PRIORITIES = ("high", DEFAULT_PRIORITY, "low")

MARKER_KINDS = ("conventional_commit", "heading", "prose")

# Materiality levels; a level's score is its 1-based index.
MATERIALITY_LEVELS = ("low", "medium", "high", "critical")
MATERIAL_LEVELS = ("high", "critical")

# Materiality level of each change type before adjustments.
BASE_MATERIALITY = {
    "archived": "critical",
    "license_changed": "critical",
    "renamed_or_transferred": "critical",
    "breaking_release": "high",
    "major_release": "high",
    "default_branch_changed": "medium",
    "minor_release": "medium",
    "release_unclassified": "medium",
    "unarchived": "medium",
    "went_stale": "medium",
    "description_changed": "low",
    "homepage_changed": "low",
    "patch_release": "low",
    "star_spike": "low",
    "topics_changed": "low",
    "tracking_category_changed": "low",
    "tracking_priority_changed": "low",
}

# Tie-breaker for digest lines with equal scores: these change types sort first, in this order.
DIGEST_PRECEDENCE = (
    "archived",
    "license_changed",
    "renamed_or_transferred",
    "breaking_release",
    "major_release",
    "went_stale",
)

# Values of ``source_model``, which identifies the detector that produced an event.
METADATA_SOURCE = "int_metadata_changes"
RELEASE_SOURCE = "int_release_events"
ACTIVITY_SOURCE = "int_activity_signals"
