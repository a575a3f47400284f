"""Render and parse the loader's XML result documents: header, test steps and equipment."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_join, from_xml, transform

from fabgauge.functions.columns import ColumnOrName, to_column
from fabgauge.functions.names import DOCUMENT_KEYS, document_name
from fabgauge.functions.numbers import number_text
from fabgauge.functions.times import excel_day, format_time
from fabgauge.functions.xml import Markup, element, escape, render, text_element
from fabgauge.operators.reshape import Item, logged_item
from fabgauge.settings import Station

XML_DECLARATION = '<?xml version="1.0" encoding="utf-8"?>\n'
NAMESPACES = {
    "xmlns:xsi": "http://www.w3.org/2001/XMLSchema-instance",
    "xmlns:xsd": "http://www.w3.org/2001/XMLSchema",
}

# Schema of a parsed document. A leading underscore marks an XML attribute.
RESULT_SCHEMA = """struct<
    _startDateTime: string, _endDateTime: string, _Result: string,
    Header: struct<
        _SerialNumber: string, _PartNumber: string, _Operation: string, _TestStation: string,
        _Operator: string, _StartTime: string, _Site: string, _BatchNumber: string,
        _LotNumber: string, _Quantity: string>,
    HeaderMisc: struct<Item: array<struct<_Description: string, _VALUE: string>>>,
    TestStep: array<struct<
        _Name: string, _startDateTime: string, _endDateTime: string, _Status: string,
        Data: array<struct<
            _DataType: string, _Name: string, _Units: string, _Value: string,
            _CompOperation: string>>>>,
    TestEquipment: struct<Item: array<struct<_DeviceName: string, _DeviceSerialNumber: string>>>
>"""


@dataclass(frozen=True)
class Header:
    """Source columns for a document's header, also used to build its file name."""

    station: Station
    operation: ColumnOrName = "operation_name"
    serial: ColumnOrName = "serial_no"
    part: ColumnOrName = "part_number"
    operator: ColumnOrName = "operator_code"
    lot: ColumnOrName = "serial_no"
    start: ColumnOrName = "start_time"
    end: ColumnOrName | None = None
    batch: ColumnOrName | None = None
    quantity: ColumnOrName | None = None

    def file_name(self, keys: Sequence[str] = DOCUMENT_KEYS) -> Column:
        """Return the document's file name, before name collisions are resolved."""
        return document_name(
            self.station, self.operation, self.part, self.serial, self.start, keys
        )


@dataclass(frozen=True)
class Step:
    """One test step of a document. The name may be a constant or a column."""

    name: str | Column
    items: Sequence[Item]


@dataclass(frozen=True)
class StepForEach:
    """One test step for each element of an array column."""

    array: ColumnOrName
    step: Callable[[Column], Step]


def build_sorting_step(position: ColumnOrName | None, *extra_items: Item) -> Step:
    """Build the final step, which the loader uses to sort a chart's points and look up their lot.

    If given, `extra_items` replace the two lot number items.
    """
    items = [Item("STARTTIME_SORTED", excel_day("start_time"), decimals=0)]
    if position is not None:
        items.append(Item("SORTNUMBER", position, decimals=0))
    lot_items = (
        logged_item("LotNumber_5", "serial_no"),
        logged_item("LotNumber_9", "lot9"),
    )
    return Step("SORTED_DATA", [*items, *(extra_items or lot_items)])


def _escape_label(name: str | Column) -> str | Column:
    return name if isinstance(name, str) else escape(name)


def _render_data_element(item: Item) -> Markup:
    attributes = {
        "DataType": item.data_type,
        "Name": _escape_label(item.name),
        "Units": item.units,
        "Value": (
            number_text(item.value, item.decimals)
            if item.is_numeric
            else escape(item.value)
        ),
        "CompOperation": item.comparison,
    }
    return element(3, "Data", attributes)


def _render_step_element(
    step: Step | StepForEach, shared_attrs: Mapping[str, str | Column | None]
) -> Markup:
    if isinstance(step, StepForEach):
        rendered_steps = transform(
            step.array,
            lambda x: render(_render_step_element(step.step(x), shared_attrs)),
        )
        return [array_join(rendered_steps, "")]
    attributes = {"Name": _escape_label(step.name), **shared_attrs}
    return element(2, "TestStep", attributes, *map(_render_data_element, step.items))


def render_result_xml(
    header: Header,
    steps: Sequence[Step | StepForEach],
    outcome: str | Column = "Passed",
    description: str | None = None,
    equipment: Mapping[str, ColumnOrName] | None = None,
    notes: Mapping[str, ColumnOrName] | None = None,
    step_status: str | None = None,
) -> Column:
    """Render one escaped XML result document per record. Nulls are written as empty strings.

    `description` and `notes` go in a `HeaderMisc` element after the header. Each step's status
    is `step_status`, which defaults to `outcome`.
    """
    start = format_time(header.start, "xml")
    status = _escape_label(outcome)
    time_attrs = {
        "startDateTime": start,
        "endDateTime": None if header.end is None else format_time(header.end, "xml"),
    }
    header_attrs = {
        "SerialNumber": escape(header.serial),
        "PartNumber": escape(header.part),
        "Operation": escape(header.operation),
        "TestStation": header.station.name,
        "Operator": escape(header.operator),
        "StartTime": start,
        "Site": header.station.site,
        "BatchNumber": None if header.batch is None else escape(header.batch),
        "LotNumber": escape(header.lot),
        "Quantity": None if header.quantity is None else escape(header.quantity),
    }
    children = [element(2, "Header", header_attrs)]
    misc_items = (
        []
        if description is None
        else [element(3, "Item", {"Description": description})]
    )
    for name, text in (notes or {}).items():
        misc_items.append(text_element(3, "Item", {"Description": name}, text))
    if misc_items:
        children.append(element(2, "HeaderMisc", {}, *misc_items))
    children += [
        _render_step_element(step, {**time_attrs, "Status": step_status or status})
        for step in steps
    ]
    if equipment:
        devices = [
            element(
                3, "Item", {"DeviceName": name, "DeviceSerialNumber": escape(serial)}
            )
            for name, serial in equipment.items()
        ]
        children.append(element(2, "TestEquipment", {}, *devices))
    result = element(1, "Result", {**time_attrs, "Result": status}, *children)
    return render([XML_DECLARATION, *element(0, "Results", NAMESPACES, result)])


def manifest_xml(
    header: Header, table_item: Column, csv_path: Column, result: str, step_status: str
) -> Column:
    """Render a result document whose only item gives the loader the path of a CSV batch."""
    step = Step(
        to_column(header.operation), [logged_item(table_item, csv_path, "Table")]
    )
    return render_result_xml(header, [step], result, step_status=step_status)


def parse_result_xml(col: ColumnOrName, schema: str = RESULT_SCHEMA) -> Column:
    """Parse a document using `RESULT_SCHEMA` or a subset of it. Malformed XML raises an error."""
    options = {"mode": "FAILFAST", "ignoreSurroundingSpaces": "false"}
    return from_xml(col, f"Result {schema}", options)["Result"]
