"""Small input tables covering the edge cases that the schemas allow.

All data is synthetic, including the malformed text. Values are sampled from short lists to produce
frequent key collisions, ties and nulls.
"""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from cashcycle.sources.schemas import SCHEMAS

ORDER_IDS = [
    "1",
    "01",
    "10",
    "9",
    "K1",
    "k1",
    " 1",
    "",
    "ñ",
    "😀",
    "￮",
    'a,"b"',
    *"ABCDEFGHIJKL",
]
DOCUMENT_NUMBERS = ["900001", "900002", "0900001", "400001", "4000012", "111111"]
CLIENT_NUMBERS = ["7", "07", "7 ", "", None, "__MISSING__", "nan"]
PAYMENT_TERMS = [
    *[
        "4E60",
        "4e30 ",
        "4125",
        "32-C",
        "32c",
        "0000",
        "0",
        "41 7",
        "425",
        "7/10",
        "N120",
        "Y500",
    ],
    *[
        "4 400",
        "12345",
        "A1234",
        "1A",
        "-",
        " ",
        "",
        "nan",
        "None",
        "contado",
        "4E\t\n45",
        "é5",
    ],
    *["4E60 net 60 days", "1 2/3", None],
]
INCOTERMS = [
    *[
        "DAP España",
        "ddp  destino",
        "xx cif, Valencia",
        "FCAMADRID",
        "FCAX FCA León",
        "EXW",
    ],
    *[
        "ZZZ Paris",
        "ZZZ",
        "fob große",
        "CIP nan",
        "DAP DAP soria",
        "EXWCIF CIF x",
        "nan",
        "...",
    ],
    *["DPU\xa0Espanya", "CPT Níjar", "x CPTX", "", " ", None],
]
OCR_DATES = [
    *[
        "21.03.2025",
        "22.03.2025",
        "01.01.2024",
        "x21.03.20251",
        "2103.2025",
        "21.03.25",
        "21.03",
    ],
    *[
        "31.12.9999",
        "31.02.2024",
        "29.02.2024",
        "00.01.2024",
        "01.01.1899",
        "31.12.2100",
        "",
    ],
    *["1.3.2025", "121.03.2025", " ", None, None],
]
CRM_DATES = [
    *[
        "05/03/2024",
        "5.3.24",
        "5-3/2024 10:00",
        "2024-03-05",
        "2024/3/5T10:00\nx",
        "2024.03.05",
    ],
    *[
        "45000",
        "45000.75",
        "045000",
        "19999",
        "73415",
        "73416",
        "80000.5",
        "45000.",
        "03/13/2024",
    ],
    *[
        "31/12/9999",
        "5/3/024",
        "\t05/03/2024\r\n",
        "05/03/2024x",
        "45000 1",
        "nan",
        "",
        " ",
        None,
    ],
]
MONEY_TEXTS = [
    *[
        "1234.50 EUR",
        "1, 234.50 EUR",
        "1234_56 EUR",
        "1234 56 EUR",
        "99.00 USD",
        "EUR",
        "12EUR 3",
    ],
    *[
        "(1,234.56)",
        "(-5)",
        "12,5 EUR",
        "1.234,56",
        "€ 7",
        "1,2,3",
        ".5",
        "5.",
        ".",
        "+3",
        "-4_5",
    ],
    *[
        "1e5",
        "nan",
        "Infinity",
        "5d",
        "1.2.3 EUR",
        "7\n",
        " 8\tEUR",
        "-12345EUR",
        "",
        " ",
        None,
    ],
]
LEDGER_AMOUNTS = [
    *[
        "1,234.50",
        "1,234.50-",
        "-7",
        " 12.5 ",
        "0.00-",
        "-",
        "",
        None,
        "9999999999999.99",
        "3 -",
    ],
    *["1.234", "12.", ".5", "1 2", "abc", "10000000000000"],
]
INVOICE_TYPES = [
    *[
        "po_invoice",
        "final_invoice",
        "partial_invoice",
        "down_payment_invoice_recification",
    ],
    *[
        "cancelled_downpayment_invoice",
        " PO_INVOICE",
        "Final-Invoice!",
        "rectification",
        "NaN",
    ],
    *["_nan_", "--", "", None],
]
DATES = [
    *[
        date(2024, 1, 31),
        date(2024, 2, 1),
        date(2024, 2, 29),
        date(2024, 3, 31),
        date(2024, 4, 5),
    ],
    *[
        date(2024, 2, 1),
        date(2024, 2, 8),
        date(2025, 6, 1),
        date(1900, 1, 1),
        date(2100, 12, 31),
    ],
    None,
]
FLOAT_VALUES = [100.0, 0.1, 0.2, -0.3, 0.0, 1234.56, -50.0, 1e-7, 1e15, None, None]
AMOUNTS = [
    Decimal(text) for text in ("100.00", "0.00", "-40.10", "0.01", "99999999999.99")
]
TEXT_VALUES = [
    "a",
    "A",
    "año €",
    'say "hi"',
    "back\\slash",
    "two\r\nlines",
    " pad ",
    "NA",
    "",
    None,
]
REFERENCES = ["inv 1", " inv 1 ", "FV-2", "", " ", None]

REPORT_HEADERS = {
    "billing": [
        "|Doc.no. | Ref. value|On |Text|",
        "  ||On|Doc.no.|on|REF. VALUE||",
        "|%|Doc.no.|#|",
        "|doc.no.|Ref. value|On|x|",
    ],
    "po_history": [
        "|Text|Material Document|Document Date|Amount|Trans./event type|",
        "|Text|Amount|Material Document|Trans./event type",
        "|Text|Material Document|Amount|",
    ],
    "customer_items": ["|St|Clearing|Clearing|", "|Clearing|", "|St|x|Clearing date|"],
    "vendor_items": [
        "|St|Profit Ctr|Clearing|",
        "|Clearing|x|Profit Ctr|",
        "|St|Clearing|",
    ],
    "po_items": ["Items of 400001", "111111111111"],
}
REPORT_CELLS = [
    *DOCUMENT_NUMBERS,
    "21.03.2025",
    " 22.03.2025\t",
    "21.03.20251",
    "1,500.00-",
    " ",
    "*",
    "x",
]
CSV_HEADERS = [
    ",doc_type,doc_no,ref_value,on",
    "Unnamed: 0,material_document,amount,document_date,clearing_date",
    'doc_no,doc_no,"on",supplier_num,mvt',
    ",client_number,so_date,On,note",
]
CSV_FIELDS = [
    "900001",
    '"1,234.50"',
    '"say ""hi"", bye"',
    "",
    '""',
    " 7 ",
    "a\\",
    "21.03.2025",
]


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    random = Random(seed)
    builders = {
        "order_screens": _generate_screens,
        "document_flow": _generate_captions,
        "erp_reports": _generate_reports,
        "order_files": _generate_files,
        "order_headers": _generate_headers,
        "invoice_lines": _generate_lines,
        "opportunities": _generate_opportunities,
        "sales_orders": _generate_orders,
        "invoices": _generate_invoices,
        "clearing_holdout": _generate_clearing_scores,
        "count_holdout": _generate_count_scores,
        "schedule_holdout": _generate_schedule_scores,
    }
    tables = {name: list(build(random)) for name, build in builders.items()}
    for name in ("order_screens", "erp_reports", "invoice_lines"):
        tables[name] += random.choices(tables[name], k=len(tables[name]) // 4)
    for rows in tables.values():
        random.shuffle(rows)
    return tables


def _pick(random, **pools):
    return {name: random.choice(pool) for name, pool in pools.items()}


def _generate_timestamp(random):
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(
        hours=random.choice([-1, 0, 23.99, 300])
    )


def _generate_header_fields(random):
    return _pick(
        random,
        client_number=[*CLIENT_NUMBERS, "8", "9"],
        so_date=OCR_DATES,
        incoterms=INCOTERMS,
        terms_of_payment=PAYMENT_TERMS,
        wbs_element=TEXT_VALUES,
        req_deliv_date=OCR_DATES,
        net_value=MONEY_TEXTS,
    )


def _generate_screens(random):
    for capture_id in range(70):
        capture = {"capture_id": capture_id, "captured_at": _generate_timestamp(random)}
        order_fields = _pick(
            random,
            sales_order_id=[*ORDER_IDS, *"MNOPQ"],
            order_found=[True] * 7 + [False],
        )
        yield capture | order_fields | _generate_header_fields(random)


def _generate_captions(random):
    doc_types = [
        "Final Invoice",
        "PURCHASE ORDER",
        "purchase order",
        "Cancel. Partial Inv.",
    ] * 3
    doc_types += [
        "final  invoice",
        "cancel.downpmt inv",
        "12345 Down P. Inv. Rect",
        "Note",
        "",
    ]
    for order_id in [*ORDER_IDS[:3], *"MNOPQ"]:
        for line_no in range(12):
            parts = [
                random.choice(pool)
                for pool in (doc_types, [*DOCUMENT_NUMBERS, "12"], OCR_DATES[:5])
            ]
            caption = random.choice(
                [" ".join(parts)] * 8 + [" ".join(reversed(parts)), None]
            )
            yield {"sales_order_id": order_id, "line_no": line_no, "caption": caption}


def _generate_report_text(random, report_kind):
    lines = ["Title", "|Selection|all|"]
    for _ in range(random.choice([0, 1, 2, 3, 3])):
        header = random.choice(REPORT_HEADERS[report_kind])
        lines += [header, "|------|"]
        for _ in range(random.randrange(8)):
            first_cell = random.choice(
                ["IR-L", "ir", " IR", "GR", "* sum", " ", "21.03.2025"]
            )
            n_remaining_cells = header.strip(" |").count("|") + random.choice(
                [0, 0, 0, 0, 1, -1]
            )
            cells = [first_cell, *random.choices(REPORT_CELLS, k=n_remaining_cells)]
            lines.append(random.choice(["|", "|", " \t|", ""]) + "|".join(cells) + "|")
    return random.choice(["\n", "\r\n"]).join(lines)


def _generate_reports(random):
    for report_id in range(500):
        report_kind = random.choice(list(REPORT_HEADERS))
        receipt_reads = [
            _pick(
                random,
                material_text=[*DOCUMENT_NUMBERS, "doc 900001 x", None],
                reference=REFERENCES,
            )
            for _ in range(12)
        ]
        yield {
            "report_id": report_id,
            "report_kind": report_kind,
            "captured_at": _generate_timestamp(random),
        } | _pick(
            random,
            sales_order_id=["1", *"MNOPQ"],
            lookup_key=(
                ["inv 1", "FV-2", ""]
                if report_kind == "vendor_items"
                else [*DOCUMENT_NUMBERS, ""]
            ),
            item_no=[1, 2, None],
            supplier_text=["003000033 S.L.", "12345", "", None],
            receipt_reads=[
                receipt_reads,
                receipt_reads,
                [None, *receipt_reads],
                [],
                None,
            ],
            report_text=[_generate_report_text(random, report_kind)] * 12 + ["", None],
        )


def _generate_files(random):
    file_names = [
        "so_info.csv",
        "sales_invoices/1-raw.csv",
        "purchase_orders/4/1-raw.csv",
        "notes.txt",
    ]
    file_names += [
        "sales_invoices/1.csv",
        "other/so_info.csv",
        "sales_invoices/deep/2-raw.csv",
    ]
    for path in [
        f"so-{order_id}/{name}" for order_id in ORDER_IDS for name in file_names
    ] + file_names:
        lines = [random.choice(CSV_HEADERS)]
        for _ in range(random.randrange(6)):
            line = ",".join(
                random.choices(CSV_FIELDS, k=random.choice([0, 4, 5, 5, 5, 6]))
            )
            lines.append(line + random.choice([""] * 9 + [',"cut']))
        newline = random.choice(["\n", "\r\n"])
        text = random.choice(
            [newline.join(lines)] * 5 + [newline.join([*lines, ""])] * 5 + [""]
        )
        yield {
            "file_path": path,
            "modified_at": _generate_timestamp(random),
            "file_text": text,
        }


def _generate_headers(random):
    return [
        {"sales_order_id": order_id} | _generate_header_fields(random)
        for order_id in ORDER_IDS[1:]
    ]


def _generate_lines(random):
    for order_id in ORDER_IDS[:-3]:
        for side in ("sales", "purchase"):
            for line_no in range(random.choice([1, 1, 2, 14])):
                key = {
                    "sales_order_id": order_id,
                    "file_name": f"{side}.csv",
                    "line_no": line_no,
                }
                yield key | {
                    "side": side,
                    "captured_at": _generate_timestamp(random),
                } | _pick(
                    random,
                    doc_type=INVOICE_TYPES,
                    doc_no=[*DOCUMENT_NUMBERS[:3] * 3, " ", "", None],
                    doc_date=OCR_DATES,
                    amount=LEDGER_AMOUNTS,
                    clearing_date=OCR_DATES,
                )


def _generate_opportunities(random):
    columns = SCHEMAS["opportunities"].names[1:]
    pools = dict.fromkeys(columns, TEXT_VALUES) | {
        "sap_so_num": [*ORDER_IDS, "Z", None]
    }
    pools |= {
        name: CRM_DATES for name in columns if name.endswith(("_date", "_validity"))
    }
    pools |= {
        name: MONEY_TEXTS for name in columns if name.startswith(("amount", "expected"))
    }
    pools |= {
        "stage": ["won"],
        "phase": [None],
        "g2m": ["x"] * 20 + [None],
        "project": [""],
    }
    pools["description"] = ["long " * 40, "long " * 40 + "!", "✓ 😀", "lone\rreturn"]
    return [{"row_no": row_no} | _pick(random, **pools) for row_no in range(-2, 78)]


def _generate_orders(random):
    pools_by_type = {"string": TEXT_VALUES, "date": DATES, "double": FLOAT_VALUES}
    pools = {
        field.name: pools_by_type[field.dataType.typeName()]
        for field in SCHEMAS["sales_orders"]
    }
    pools |= {
        "client_number": CLIENT_NUMBERS,
        "incoterms": INCOTERMS,
        "terms_of_payment": PAYMENT_TERMS,
    }
    for order_id in [*ORDER_IDS[2:], *[f"X{i}" for i in range(70)]]:
        yield _pick(random, **pools) | {"sales_order_id": order_id}


def _generate_invoices(random):
    for order_id in [*ORDER_IDS, *[f"X{i}" for i in range(60)]]:
        n_invoices = 90 if order_id == "10" else random.choice([1, 1, 2, 4])
        for invoice_num in random.sample(range(400), n_invoices):
            yield {"sales_order_id": order_id, "invoice_num": str(invoice_num)} | _pick(
                random,
                invoice_type=INVOICE_TYPES,
                invoice_date=DATES,
                amount=AMOUNTS,
                clearing_date=DATES,
            )
    for order_id in ORDER_IDS[:8]:
        yield {
            "sales_order_id": order_id,
            "invoice_num": DOCUMENT_NUMBERS[0],
            "amount": AMOUNTS[1],
        }


def _generate_clearing_scores(random):
    columns = SCHEMAS["clearing_holdout"].names
    days = [0.0, 7.0, 8.5, 45.0, 300.25]
    pools = {name: days for name in columns if name.startswith(("pred_", "expert_"))}
    pools |= {
        name: [0.0, 0.25, 0.5, 1.0]
        for name in columns
        if name.startswith(("gate_", "p_"))
    }
    pools |= {
        "sales_order_id": ORDER_IDS,
        "invoice_type": INVOICE_TYPES,
        "invoice_date": DATES[:-1],
    }
    pools |= {
        "client_number": CLIENT_NUMBERS,
        "account_name": PAYMENT_TERMS + ORDER_IDS,
        "terms_of_payment": PAYMENT_TERMS,
    }
    pools["actual_days_to_clear"] = [0, 1, 7, 8, 15, 30, 45, 46, 90, 120, 121]
    return [
        _pick(random, **pools) | {"invoice_num": str(invoice_num)}
        for invoice_num in range(300)
    ]


def _generate_count_scores(random):
    for feature_set in ("crm_only", "crm_erp", "counts only"):
        for order_id in ORDER_IDS[:-2]:
            yield {"sales_order_id": order_id, "feature_set": feature_set} | _pick(
                random,
                target_invoice_count=[0, 1, 2, 4, 8, 9, 30],
                predicted_invoice_count_raw=[
                    -3.0,
                    -0.0,
                    0.5,
                    1.5,
                    2.5,
                    3.5,
                    7.75,
                    11.0,
                    1e12,
                ],
            )


def _generate_schedule_scores(random):
    for feature_set in ("crm_only", "crm_erp", "007", ""):
        for order_id in ORDER_IDS:
            for sequence in random.sample(range(10), 3):
                key = {"sales_order_id": order_id, "feature_set": feature_set}
                yield key | {"invoice_sequence": sequence} | _pick(
                    random,
                    invoice_num=DOCUMENT_NUMBERS,
                    invoice_type=INVOICE_TYPES[:4] + [""],
                    invoice_date=DATES[:-1],
                    target_days_to_invoice=[-5, 0, 1, 120, 121, 360, 361],
                    target_amount_abs=(
                        [0.0, 1e4, 10000.5, 5e4, 15e4, 2e5] if feature_set else [5.0]
                    ),
                    predicted_invoice_type=INVOICE_TYPES[1:6],
                    predicted_days_to_invoice=[-2.5, 0.5, 120.0, 361.5],
                    predicted_amount_abs=[0.0, -8.0, 1e4, 77777.25],
                )
