"""Synthetic tracker dataset, small enough to compute every expected result by hand."""

from datetime import date, datetime

START = datetime(2025, 1, 1, 9)
LATER = datetime(2025, 1, 3, 9)
END = datetime(2025, 1, 3, 10)


def issue(key, project, status, parent, **overrides):
    defaults = {
        "tracker_id": 1,
        "priority_id": 21,
        "author_id": 1,
        "is_private": 0,
        "done_ratio": 0,
    }
    ids = {"id": key, "project_id": project, "status_id": status, "parent_id": parent}
    return {
        **defaults,
        **ids,
        "subject": "s",
        "created_on": datetime(2024, 3, key),
        **overrides,
    }


def rule(role, status, field, rule_name):
    return ("WorkflowPermission", role, 1, status, None, 0, 0, field, rule_name)


def make_transition(role, old_status, new_status, assignee=0, author=0):
    return (
        "WorkflowTransition",
        role,
        1,
        old_status,
        new_status,
        assignee,
        author,
        None,
        None,
    )


def edit(key, issue_id, user, role, field, value, event_time, received=None):
    return (key, issue_id, user, role, field, value, event_time, received or event_time)


def make_small_tables():
    """Return the test rows, keyed by table name.

    The tracker's bitmask disables the due date. Cost is restricted, and Watchers is disabled.
    """
    late_edit = edit(
        5, 1, 1, 1, "Subject ", "a", END, received=datetime(2025, 1, 3, 12)
    )
    planning_fields = {
        "fixed_version_id": 1,
        "due_date": date(2025, 1, 20),
        "done_ratio": 50,
    }
    return {
        "enumerations": [
            (1, "Tracker", "Bug", 1, None, 32),
            (11, "IssueStatus", "New", 1, 0, None),
            (12, "IssueStatus", "Doing", 2, 0, None),
            (13, "IssueStatus", "Done", 3, 1, None),
            (21, "IssuePriority", "Low", 1, None, None),
        ],
        "custom_fields": [
            (1, "IssueCustomField", "Area", "list", 0, 1, 1, 1, [1]),
            (2, "IssueCustomField", "Cost", "int", 0, 0, 0, 2, [1]),
            (3, "IssueCustomField", "Watchers", "user", 1, 0, 1, 3, []),
            (4, "GroupCustomField", "Room", "string", 0, 0, 1, 4, None),
            (5, "VersionCustomField", "Owner", "user", 0, 0, 1, 5, None),
        ],
        "projects": [
            {"id": 1, "name": "Site"},
            {"id": 2, "name": "Shop", "parent_id": 1},
            {"id": 3, "name": "Lost", "parent_id": 99},
        ],
        "users": [
            {"id": 1, "login": "ann"},
            {"id": 2, "login": "", "lastname": "Team"},
            {"id": 3, "login": "bob"},
        ],
        "project_versions": [
            {
                "id": key,
                "project_id": 1,
                "name": name,
                "effective_date": date(2025, 1, 10),
            }
            for key, name in enumerate(["v 1", "V_1", "V_12", "Name", "2.0"], start=1)
        ],
        "issues": [
            issue(
                1, 1, 11, None, assigned_to_id=3, estimated_hours=10, **planning_fields
            ),
            issue(
                2,
                2,
                12,
                1,
                fixed_version_id=1,
                estimated_hours=2,
                start_date=date(2025, 1, 1),
            ),
            issue(3, 2, 13, 2, assigned_to_id=2),
            issue(4, 9, 11, 77, author_id=8),
        ],
        "custom_values": [
            *(("Issue", 1, 1, area) for area in ("ui", "ui", "db")),
            *(("Issue", 2, 3, watcher) for watcher in ("2", "+2", "9")),
            ("Issue", 2, 1, " "),
            ("Issue", 1, 2, "5"),
            ("Issue", 2, 2, "x"),
            ("issue ", 3, 2, "7"),
            ("Principal", 2, 4, "r" * 300),
            ("Version", 1, 5, "2"),
        ],
        "access_roles": [(1, "Dev", 1), (2, "Copy", 2), (3, "admin ", 3)],
        "custom_fields_roles": [(2, 1), (2, 2)],
        "workflows": [
            *(rule(role, 13, "subject", "readonly") for role in (1, 2)),
            *(rule(role, 12, "assigned_to_id", "required") for role in (1, 2)),
            rule(1, 13, "subject", "required"),
            rule(2, 11, "3", "readonly"),
            make_transition(1, 11, 12, assignee=1),
            make_transition(1, 12, 13),
            make_transition(2, 11, 12, author=1),
        ],
        "issue_edits": [
            edit(2, 1, 3, 1, "status_id", "12", START),
            edit(1, 1, 3, 1, "assigned_to_id", "", START),
            edit(3, 1, 1, 1, "status_id", "13", LATER),
            edit(4, 1, 1, 1, "subject", "a", LATER),
            late_edit,
            late_edit,
            edit(6, 3, 1, 1, "status_id", "11", END),
            edit(7, 4, 1, 2, "status_id", "12", START),
            edit(8, 2, 1, 3, "2", "many", START),
            edit(9, 99, 1, None, "x", "1", START),
        ],
    }
