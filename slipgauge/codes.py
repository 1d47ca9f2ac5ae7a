"""Codes used in site records and labels used in reports.

Codes are matched exactly: ``blocked`` and ``Blocked `` do not match ``Blocked``. The
``unknown_code_audit`` job lists such variants so that they can be corrected at the source.
"""

# Values of the critical-task, critical-dependency and work-stop flags.
YES = "Y"
NO = "N"

# Task status in a progress report.
IN_PROGRESS = "In Progress"
BLOCKED = "Blocked"
COMPLETED = "Completed"

# Delay reasons in a progress report. "None" is a literal string meaning no delay.
NO_DELAY = "None"
MATERIAL_DELAY = "Material Delay"
LABOUR_SHORTAGE = "Labour Shortage"
WEATHER_IMPACT = "Weather Impact"
APPROVAL_PENDING = "Approval Pending"

# Category for each delay reason, and the fallback for unmapped reasons.
REASON_CATEGORIES = {
    MATERIAL_DELAY: "Supply Chain",
    LABOUR_SHORTAGE: "Resource",
    WEATHER_IMPACT: "External",
    APPROVAL_PENDING: "Administrative",
}
OTHER_CATEGORY = "Other"

# Issue types: non-conformance report, request for information, safety issue.
NCR = "NCR"
RFI = "RFI"
SAFETY = "Safety"

# Issue status.
OPEN = "Open"
CLOSED = "Closed"

# Issue severities and their scores. Any other severity scores 0.
HIGH = "High"
ISSUE_SEVERITY_SCORES = {HIGH: 3, "Medium": 2, "Low": 1}

# Weather severities and their scores. Any other severity scores as normal weather.
NORMAL = "Normal"
SEVERE = "Severe"
WEATHER_SEVERITY_SCORES = {NORMAL: 1, "Moderate": 2, SEVERE: 3}

# Thresholds for heavy rain and extreme temperatures.
HEAVY_RAIN_MM = 100
EXTREME_HEAT_C = 40
EXTREME_COLD_C = 5

# Project status as reported by the site.
ON_TRACK = "On Track"
DELAYED = "Delayed"

# Project risk categories, plus an extra level for blocked critical tasks.
LOW_RISK = "Low Risk"
MEDIUM_RISK = "Medium Risk"
HIGH_RISK = "High Risk"
CRITICAL_RISK = "Critical Risk"
