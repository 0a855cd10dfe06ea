"""Declarative description of a nested document and its source tables.

A document is built from one parent table and several child tables that
share a composite key.  Children either repeat (an array of
sub-documents, numbered within the parent by a *tail* column) or are
embedded once (a single sub-document).  Each column has up to four names:
its name in the source table, in the flat joined extract, inside a
by-value document and inside a by-key document.

The two document semantics differ as follows:

* **by-value** - one document per distinct tuple of parent, embedded and
  key columns; arrays hold the distinct child structs, and a parent with
  no child gets one all-null element.  Dates stay dates.
* **by-key** - exactly one document per key; parent and embedded values
  come from the least row under a fixed ordering; arrays hold one element
  per present tail (not null, not zero), and are empty when there is
  none.  Dates become midnight timestamps.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Column:
    """One column and its names in the source, flat, by-value and by-key shapes."""

    source: str
    flat: str
    by_value: str | None = None
    by_key: str | None = None

    @property
    def value_name(self) -> str:
        return self.by_value or self.flat

    @property
    def key_name(self) -> str:
        return self.by_key or self.value_name


@dataclass(frozen=True)
class Repeated:
    """A child table folded into an array of structs, numbered by ``tail``.

    ``fields`` lists the element fields in output order and includes the
    tail.  Arrays are sorted by the tail first, then by the other fields in
    their output order.
    """

    name: str
    table: str
    tail: Column
    fields: tuple[Column, ...]

    @property
    def others(self) -> tuple[Column, ...]:
        return tuple(c for c in self.fields if c is not self.tail)

    @property
    def sort_fields(self) -> tuple[Column, ...]:
        return (self.tail, *self.others)


@dataclass(frozen=True)
class Embedded:
    """A child table folded into one struct per document."""

    name: str
    table: str
    fields: tuple[Column, ...]


@dataclass(frozen=True)
class DocumentSpec:
    """How the flat rows and the documents of one collection are shaped."""

    parent: str
    key: tuple[Column, ...]
    header: tuple[Column, ...]
    arrays: tuple[Repeated, ...]
    embeds: tuple[Embedded, ...]
    # Embedded order in a by-value document and in a by-key document.
    value_embed_order: tuple[str, ...]
    key_embed_order: tuple[str, ...]
    # Child tables in flat-extract column order.
    flat_order: tuple[str, ...]
    # Target-only fields that a load keeps for matched documents.
    target_extra: tuple[str, ...] = ()

    # ---- names -------------------------------------------------------
    @property
    def source_keys(self) -> list[str]:
        return [c.source for c in self.key]

    @property
    def doc_keys(self) -> list[str]:
        return [c.flat for c in self.key]

    def child(self, table: str) -> Repeated | Embedded:
        for c in (*self.arrays, *self.embeds):
            if c.table == table:
                return c
        raise KeyError(table)

    def embed(self, name: str) -> Embedded:
        for e in self.embeds:
            if e.name == name:
                return e
        raise KeyError(name)

    @property
    def child_tables(self) -> list[str]:
        return [c.table for c in (*self.arrays, *self.embeds)]

    def flat_columns(self) -> list[Column]:
        """All columns of the flat extract, in order."""
        cols = [*self.key, *self.header]
        for table in self.flat_order:
            cols.extend(self.child(table).fields)
        return cols

    def attribute_columns(self) -> list[Column]:
        """Key, header and embedded columns: the by-value grouping tuple."""
        cols = [*self.key, *self.header]
        for name in self.value_embed_order:
            cols.extend(self.embed(name).fields)
        return cols

    def first_row_order(self) -> list[Column]:
        """The fixed row ordering used to pick one flat row per key.

        Key, header columns, embedded columns in by-key order, then each
        repeated child's tail followed by its other columns.
        """
        cols = [*self.key, *self.header]
        for name in self.key_embed_order:
            cols.extend(self.embed(name).fields)
        for arr in self.arrays:
            cols.extend(arr.sort_fields)
        return cols


def _c(source: str, flat: str, by_value: str | None = None, by_key: str | None = None) -> Column:
    return Column(source, flat, by_value, by_key)


_NOMINEE_TAIL = _c("key_tail", "nkeyTail", "keyTail", "keyTail")
_RIDER_TAIL = _c("key_tail", "rkeyTail", "riderKeyTail", "riderKeyTail")

#: The life-insurance policy collection: one parent (policy), two repeated
#: children (nominee, rider) and two embedded children (annuity, bank).
POLICY_SPEC = DocumentSpec(
    parent="policy",
    key=(_c("policy_no", "policyNo"), _c("owning_location", "owningLocation")),
    header=(
        _c("policy_type", "policyType"),
        _c("issue_date", "issueDate"),
        _c("maturity_date", "maturityDate"),
        _c("sum_assured", "sumAssured"),
    ),
    arrays=(
        Repeated(
            name="nomineeDetails",
            table="nominee",
            tail=_NOMINEE_TAIL,
            fields=(
                _c("nominee_name", "nomineeName"),
                _c("relationship", "relationship"),
                _c("nominee_age", "nomineeAge", "nomineeAge", "age"),
                _NOMINEE_TAIL,
            ),
        ),
        Repeated(
            name="riderDetails",
            table="rider",
            tail=_RIDER_TAIL,
            fields=(
                _RIDER_TAIL,
                _c("rider_type", "riderType"),
                _c("rider_sum_assured", "riderSumAssured"),
                _c("rider_premium", "riderPremium"),
            ),
        ),
    ),
    embeds=(
        Embedded(
            name="annuityDetails",
            table="annuity",
            fields=(
                _c("annuity_frequency", "annuityFrequency"),
                _c("annuity_type", "annuityType"),
                _c("annuity_amount", "annuityAmount"),
            ),
        ),
        Embedded(
            name="neftDetails",
            table="bank",
            fields=(
                _c("bank_name", "bankName"),
                _c("account_number", "accountNumber"),
                _c("ifsc_code", "ifscCode"),
                _c("account_holder_name", "accountHolderName"),
            ),
        ),
    ),
    value_embed_order=("neftDetails", "annuityDetails"),
    key_embed_order=("annuityDetails", "neftDetails"),
    flat_order=("nominee", "rider", "annuity", "bank"),
    target_extra=("remarks",),
)

#: Table holding policy holders; it adds no column to a document but
#: multiplies the rows of the six-table extract.
HOLDER_TABLE = "holder"
