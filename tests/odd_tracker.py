"""A small issue tracker database populated with edge cases.

All names, logins and malformed values are synthetic.
"""

import random
from datetime import date, datetime, timedelta

HUGE_ID = 2**62 + 11

TEXTS = [
    *(
        "",
        " ",
        "  ",
        "plain",
        "Plain",
        "plain ",
        " plain",
        "two words",
        "a,b",
        "a",
        "a b",
        "7 up",
    ),
    *(
        'say "hi"',
        "back\\slash",
        "ends\\",
        "\\N",
        "line\nbreak",
        "cr\r\nlf",
        "tab\t",
        "it's",
    ),
    *("Größe", "名前", "🙂", "～", "id", "NAME", "plain3", "é" * 300, "🙂" * 130),
]
VALUES = {
    "bool": ["0", "1", "1", "2", "true", " 1", "01"],
    "int": [
        "0",
        "-5",
        "+7",
        "007",
        str(2**63 - 1),
        str(2**63),
        "1.0",
        "5\n",
        "١٢",
        "1e3",
    ],
    "float": [
        "12.5",
        "-0.25",
        ".5",
        "5.",
        "1.5e3",
        "0.12345678905",
        "1e28",
        "NaN",
        "1,5",
        "0",
    ],
    "date": [
        "2024-02-29",
        "2023-02-29",
        "2024-3-5",
        "2024",
        "0000-01-01",
        "1500-01-01",
    ],
    "user": ["1", "2", "3", "4", "+5", "99", str(HUGE_ID), "me"],
    "version": ["1", "2", "03", "99", "-1", "next"],
}

# id, type, name, format, multiple, is_required, visible, position, tracker_ids
CUSTOM_FIELDS = [
    (1, "IssueCustomField", "Impact", "list", 0, 1, 1, 1, [1, 2, 2, 9]),
    (2, "issuecustomfield ", "Paid?", "BOOL", 0, 0, 0, 2, [1, 3]),
    (3, "IssueCustomField", "Due date", "date ", 0, 1, 0, None, [1, 2, 3]),
    (4, "IssueCustomField", "Fee (£)", "float", 0, 0, 1, 85, [2, None]),
    (5, "IssueCustomField", "4x4", "int", 0, 1, 1, 5, None),
    (6, "IssueCustomField", "Author", "user", 0, 0, 1, 6, [1, 2, 3]),
    (7, "IssueCustomField", "Author6", "version", 0, 0, 0, 7, [1, 2, 3]),
    (8, "IssueCustomField", "Crew", "user", 1, 0, 1, 8, []),
    (9, "IssueCustomField", "Tags", "list", 1, 0, 1, 9, [1, 2, 3]),
    (10, "IssueCustomField", "", "text", 0, 0, 1, 10, [1]),
    (11, "IssueCustomField", "owner id", "string", 0, 0, 1, 11, [1]),
    (12, "IssueCustomField", "Select", "version", 1, 0, 1, 12, [1]),
    (13, "IssueCustomField", " version", "int", 0, 0, 1, 13, [1]),
    (14, "IssueCustomField", "Attributes", "string", 0, 0, 1, 14, [1]),
    (120, "IssueCustomField", "Impact", "list", 0, 0, 1, 1, [1, 2]),
    (123, "IssueCustomField", "Impact", "link", 0, 0, 1, 1, [1, 2]),
    (20, "ProjectCustomField", "Status name", "string", 0, 1, 1, 1, [1]),
    (21, "ProjectCustomField", "Parent", "user", 0, 0, 1, 2, None),
    (30, "UserCustomField", "Desk", "user", 0, 0, 1, 1, None),
    (31, "GroupCustomField", "desk id", "int", 0, 0, 1, 1, None),
    (40, "VersionCustomField", "Follows", "version", 0, 0, 1, 1, None),
    (HUGE_ID, "VersionCustomField", "名前", "float", 0, 0, 1, 2, None),
    (50, "TimeEntryCustomField", "Night", "bool", 0, 0, 1, 1, None),
]

# id, type, name, position, is_closed, fields_bits
ENUMERATIONS = [
    (1, "Tracker", "Fault", 1, None, 0),
    (2, "TRACKER ", 'Wish, "big"', None, None, 0b10110101),
    (3, "Tracker", "", 100, None, None),
    (11, "IssueStatus", "New", 1, 0, None),
    (12, "issuestatus", "In\nwork", 2, 0, None),
    (13, "IssueStatus", "Limbo", 3, None, None),
    (107, "IssueStatus", "Done \\", None, 1, None),
    (21, "IssuePriority", "Low", 1, 0, None),
    (22, "IssuePriority", "High", 2, None, None),
]

TRACKERS = [1, 1, 1, 2, 2, 3, 3, 9, 21]
STATUSES = [11, 11, 12, 12, 13, 107, 107, 19, 21]
USERS = [1, 2, 3, 4, 5, HUGE_ID, 99]
ROLES = [1, 2, 3, 4, 5, 120, 123, HUGE_ID, 99]
FIELD_NAMES = [
    *(
        "subject",
        "description",
        "Due_Date",
        "assigned_to_id ",
        "category_id",
        "done_ratio",
    ),
    *(
        "parent_issue_id",
        "fixed_version_id",
        "estimated_hours",
        "priority_id",
        "parent_id",
    ),
    *("1", "2", "3", "4", "5", "6", "7 ", "9", "120", "03", "20", "", "nonsense"),
]
RULES = [
    "readonly",
    "required",
    "required",
    "READONLY ",
    "hidden",
    "optional",
    "locked",
    "",
    None,
]

# Just before the daylight saving time transition in New York, when clocks skip an hour.
FIRST_EDIT_TIME = datetime(2025, 3, 9, 1, 30)


def make_edge_case_tables():
    """Generate deterministic rows for all twelve tables."""
    choice = random.Random(7).choice
    issues = [
        _make_issue(choice, issue_id, parent_id)
        for issue_id, parent_id in _make_parent_map(choice).items()
    ]
    issue_ids = [issue["id"] for issue in issues]
    logins = ["ann", "", "  ", None, "Bo ", "giant"]
    role_names = [
        "ADMIN",
        None,
        "\\N",
        "admin ",
        "",
        'Twin, "A"\n',
        'Twin, "A"\n',
        " Last ",
    ]
    workflows = [_make_workflow(choice) for _ in range(900)]
    return {
        "issues": issues,
        "custom_values": _make_custom_values(choice, issue_ids),
        "custom_fields": CUSTOM_FIELDS,
        "enumerations": ENUMERATIONS,
        "projects": [
            {
                "id": project_id,
                "name": choice(TEXTS),
                "status": choice([1, 5, 9, 7]),
                "parent_id": parent_id,
            }
            for project_id, parent_id in [
                (1, 4),
                (2, 1),
                (3, None),
                (4, None),
                (5, 77),
                (6, 6),
                (7, 4),
            ]
        ],
        "issue_categories": [(1, 1, "Back end"), (2, 9, "")],
        "users": [
            {
                "id": user_id,
                "login": login,
                "firstname": "",
                "lastname": f"Team {user_id}",
                "status": 1,
            }
            for user_id, login in zip(USERS, logins, strict=False)
        ],
        "project_versions": [
            {
                "id": version_id,
                "project_id": 1,
                "name": name,
                "effective_date": choice(_DATES),
            }
            for version_id, name in enumerate(
                ["plain", "x", "PLAIN", *TEXTS, *TEXTS], start=1
            )
        ],
        "access_roles": [
            (role_id, name, None if role_id == 5 else 3)
            for role_id, name in zip(ROLES, role_names, strict=False)
        ],
        "custom_fields_roles": [
            (choice([1, 2, 3, 7, 99]), choice(ROLES[:5])) for _ in range(20)
        ],
        "workflows": workflows
        + [{**row, "role_id": 123} for row in workflows if row["role_id"] == 120],
        "issue_edits": _make_edits(choice, issue_ids),
    }


_DATES = [None, date(2024, 1, 31), date(2024, 6, 1), date(2025, 2, 28)]


def _make_parent_map(choice):
    parents = {1: None, 2: None, HUGE_ID: None, 3: HUGE_ID}
    for issue_id in range(4, 60):
        parents[issue_id] = choice([None, 1, 1, choice(list(parents))])
    parents |= {issue_id: issue_id + 1 for issue_id in range(100, 175)} | {175: 2}
    parents |= {200: 999, 201: 200, 210: 210, 211: 210}
    parents |= {issue_id: 220 + (issue_id + 7) % 20 for issue_id in range(220, 240)} | {
        70: 225,
        71: 70,
    }
    return parents


def _make_issue(choice, issue_id, parent_id):
    left = choice([None, *range(1, 30)])
    return {
        "id": issue_id,
        "parent_id": parent_id,
        "tracker_id": choice(TRACKERS),
        "project_id": choice([1, 1, 2, 3, 5, 7, 99]),
        "category_id": choice([None, 1, 2, 99]),
        "status_id": choice(STATUSES),
        "assigned_to_id": choice([None, *USERS]),
        "priority_id": choice([21, 22] * 8 + [29]),
        "fixed_version_id": choice([None, 1, 2, 3, 999]),
        "author_id": choice(USERS),
        "root_id": choice([None, 1, 1, 1, issue_id]),
        "lft": left,
        "rgt": choice(
            [None, 2**63 - 1, *((left or 0) + gap for gap in (-1, 0, 1, 1, 1, 2, 6))]
        ),
        "subject": choice(TEXTS),
        "description": choice([None, *TEXTS]),
        "is_private": 0,
        "start_date": choice(_DATES),
        "due_date": choice(_DATES),
        "estimated_hours": choice([None, 0.0, 0.1, 2.5, 40.0]),
        "done_ratio": choice([0, 30, 100]),
        "created_on": choice(
            [None, datetime(2024, 1, 31, 23, 59, 59), datetime(2024, 3, 10, 2, 30)]
        ),
        "updated_on": choice([None, datetime(2024, 5, 1), datetime(2030, 1, 1)]),
        "closed_on": choice([None, datetime(2024, 2, 1), datetime(2024, 12, 1)]),
    }


def _make_custom_values(choice, issue_ids):
    entity_specs = {
        "issue": (
            ["Issue"] * 8 + ["ISSUE", "issue ", "Project"],
            [*issue_ids[:110], 998],
            70,
        ),
        "project": (["Project", "project "], [1, 2, 3, 99], 6),
        "user": (["Principal", "Principal", "User"], USERS, 8),
        "group": (["Principal"], USERS[2:], 4),
        "version": (["Version"], range(1, 20), 12),
        "timeentry": (["TimeEntry", "Issue"], issue_ids, 6),
    }
    rows = [("Issue", issue_id, 77, None) for issue_id in issue_ids[110:130]]
    for field_id, field_type, _, field_format, *_ in CUSTOM_FIELDS:
        entity_types, entity_ids, count = entity_specs[
            field_type.lower().partition("custom")[0]
        ]
        values = [None, "", *VALUES.get(field_format.lower().strip(), TEXTS)]
        rows += [
            (choice(entity_types), choice(entity_ids), field_id, choice(values))
            for _ in range(count)
        ]
    rows += [
        ("Issue", 3, 9, choice([None, "", f"tag{number}"])) for number in range(600)
    ]
    rows += (
        [("Issue", 4, 9, "")] * 300
        + [("Issue", 5, 9, None)] * 300
        + [("Issue", 5, 9, "z")]
    )
    return rows + rows[::25]


def _make_workflow(choice):
    types = ["WorkflowPermission"] * 3 + [
        "workflowpermission ",
        "WorkflowTransition",
    ] * 2
    return {
        "type": choice(types),
        "role_id": choice([role for role in ROLES if role not in (5, 123)]),
        "tracker_id": choice(TRACKERS),
        "old_status_id": choice(STATUSES),
        "new_status_id": choice([None, *STATUSES]),
        "assignee": 0,
        "author": choice([0, 1]),
        "field_name": choice([None, *FIELD_NAMES]),
        "rule": choice(RULES),
    }


def _make_edits(choice, issue_ids):
    numeric_values = [str(number) for number in (1, 2, 21, 22, 30, 175, 210, 2**31, -3)]
    mixed_values = [
        None,
        "",
        " ",
        "2.5",
        "2.",
        "2025-02-28",
        "2025-02-30",
        "text",
        *numeric_values,
    ]
    edits = []
    for edit_id in range(1, 701):
        field_name = choice(
            ["status_id"] * 8 + ["STATUS_ID ", "parent_issue_id", *FIELD_NAMES]
        )
        is_status = field_name.lower().startswith("status")
        days = choice([0, 0, 0, 1, 4])
        minutes = choice([0, 40, 50, 100])
        edited_on = FIRST_EDIT_TIME + timedelta(days=days, minutes=minutes)
        edits.append(
            {
                "id": edit_id,
                "issue_id": choice(
                    [3, 4, choice([998, *issue_ids]), choice(issue_ids)]
                ),
                "user_id": choice(USERS),
                "role_id": choice([None, *ROLES]),
                "field_name": field_name,
                "new_value": choice(
                    [*map(str, STATUSES), " 11", None] if is_status else mixed_values
                ),
                "edited_on": edited_on,
                "received_on": edited_on
                + timedelta(seconds=choice([1, 3600, 3601, 500_000])),
            }
        )
    return sorted(edits, key=lambda edit: edit["received_on"]) + edits[::9]
