"""Test data factories for order requests and staged import sets."""

import json


def order(lines: list | None = None, **header_overrides) -> dict:
    """Build a valid order, applying the given header overrides."""
    required_fields = {
        "customerId": "42",
        "companyId": "C1",
        "salesLocationId": 3,
        "shipToId": "7",
    }
    return {
        "header": required_fields | header_overrides,
        "lines": [line()] if lines is None else lines,
    }


def line(**overrides) -> dict:
    """Build a valid order line, applying the given overrides."""
    return {
        "itemId": "ITEM-9",
        "unitQuantity": "2.50",
        "unitOfMeasure": "EA",
        "unitPrice": "12.5000",
    } | overrides


def requests(*payloads, first_id: int = 1) -> list[dict]:
    """Build inbox rows with consecutive IDs. Non-string payloads are serialized as JSON."""
    return [
        {
            "id": request_id,
            "payload": payload if isinstance(payload, str) else json.dumps(payload),
            "processed": False,
            "created_at": "2024-12-16T10:00:00",
        }
        for request_id, payload in enumerate(payloads, first_id)
    ]


def make_staged_set(set_number: str, lines: int = 1, **header_overrides) -> dict:
    """Build a pending import set with the given number of lines."""
    order_lines = [
        {"import_set_number": set_number, "line_no": index + 1, "item_id": "A"}
        for index in range(lines)
    ]
    return {
        "import_set_no": set_number,
        "company_id": "C1",
        "order_lines": order_lines,
    } | header_overrides
