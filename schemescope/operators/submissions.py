"""Validation and staging of workbook submissions.

A ``Submissions`` object holds the plans of one validation run over an inbox.
Everything is derived from two grains:

* the **sheet profile**, one row per data sheet, built from its header row with
  array functions (normalised names, repeat suffixes, collisions, positions of
  the required fields and of ``entity_id``). It is small: one row per sheet.
* the **data rows**, one row per sheet row, joined once to their sheet profile.
  Row-level facts (blank, required cells missing, the entity id) are array
  expressions on that join, and every per-sheet or per-file verdict is a partial
  aggregation of them, so a very large sheet never has to fit in one task.

Nothing is collected to the driver; the verdict of every file is a DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import norm_name, strip
from ..session import bounded_broadcast, cut_lineage
from ..sources.tables import Tables
from ..sources.workbooks import (WORKBOOK_NAME, base_name, dataset_code, extension, is_data_sheet,
                                 workbook_uploads)

# The five envelope fields every data sheet starts with; required when a dataset has no rules.
ENVELOPE_FIELDS = ["reportcode", "entity_id", "entityname", "referenceperiodyear", "referenceperiod"]

# Verdict codes of the validation and staging logs.
STATUS_CODES = {
    "VALID": "VLD",
    "INVALID": "INV",
    "CORRUPT": "CRPT",
    "RESUBMISSION": "RESUB",
    "INVALID_RESUBMISSION": "INVRES",
    "DUPLICATE_COLUMN": "DUPCO",
}

# Suffix added to the name of a file that is sent back, by reason.
ROUTE_SUFFIX = {
    "mandatory": "_INVALID_ERROR",
    "entity": "_ENTITY_ERROR",
    "CORRUPT": "_CORRUPT",
    "RESUBMISSION": "_RESUBMISSION_ERROR",
}

# Priority of roles when one id is registered more than once.
ROLE_PRIORITY = {"trustee": 1, "custodian": 2, "fund_manager": 3}

MANDATORY_RULE = "mandatory field"


def code_of(status: Column) -> Column:
    m = F.create_map(*[x for k, v in STATUS_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, status)


def refresh_field_rules(field_rules: DataFrame) -> DataFrame:
    """Clean the raw field inventory and keep the mandatory fields.

    Codes are trimmed; names and rules trimmed and lower-cased. Repeated rows
    stay; a row without a rule is dropped.
    """
    rule = norm_name(F.col("validation_rule"))
    return (field_rules.filter(rule == MANDATORY_RULE)
                       .select(strip(F.col("dataset_code_id")).alias("dataset_code_id"),
                               norm_name(F.col("datafield_name")).alias("datafield_name"),
                               rule.alias("validation_rule")))


def error_codes(rules: DataFrame) -> DataFrame:
    """Distinct mandatory field names numbered from 0 in code-point order.

    The rule table is register-sized, so the global ordering window is cheap.
    """
    names = rules.select("datafield_name").filter(F.col("datafield_name").isNotNull()).distinct()
    w = Window.orderBy("datafield_name")
    return names.select("datafield_name", (F.dense_rank().over(w) - 1).cast("int").alias("code"))


def _sha_words(text: Column) -> list[Column]:
    """Four 60-bit words of the SHA-256 of ``text`` (as non-negative longs)."""
    h = F.sha2(text, 256)
    return [F.conv(F.substring(h, 1 + 15 * i, 15), 16, 10).cast("long") for i in range(4)]


def _cells_text(cells: Column) -> Column:
    """Unambiguous text of a cell list: null differs from empty text, commas cannot split."""
    one = F.transform(cells, lambda c: F.when(c.isNull(), F.lit("N"))
                      .otherwise(F.concat(F.lit("S"), F.length(c).cast("string"), F.lit(":"), c)))
    return F.concat_ws(",", one)


def free_names(headers: Column) -> Column:
    """Headers from left to right; one whose exact name is taken gets the first free suffix of .1, .2 and so on."""
    def taken(names: Column, name: Column) -> Column:
        return F.exists(names, lambda y: y.eqNullSafe(name))

    def numbered(names: Column, x: Column) -> Column:
        free = F.filter(F.sequence(F.lit(1), F.size(names) + 1),
                        lambda k: ~taken(names, F.concat(x, F.lit("."), k.cast("string"))))
        return F.concat(x, F.lit("."), F.get(free, F.lit(0)).cast("string"))

    return F.aggregate(headers, F.array().cast("array<string>"), lambda names, x: F.concat(
        names, F.array(F.when(x.isNotNull() & taken(names, x), numbered(names, x)).otherwise(x))))


class Submissions:
    """Plans of one validation run over ``uploads`` and ``sheet_rows``.

    ``strict``: a dataset with mandatory rules is checked against them; when
    false every dataset is checked on the envelope only. ``materialize``: the
    small per-sheet and per-file tables (profiles, sheet facts, fingerprints,
    verdicts) are written once to the checkpoint folder and shared. ``names``: pattern
    of the file names that are submissions.
    """

    def __init__(self, tables: Tables, strict: bool = True, materialize: bool = True, names: str = WORKBOOK_NAME):
        self.t = tables
        self.names = names
        self.strict = strict
        self.materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialise a small per-sheet or per-file table once; its consumers plan on a scan."""
        return cut_lineage(df) if self.materialize else df

    # ------------------------------------------------------------------ inputs
    @cached_property
    def workbooks(self) -> DataFrame:
        return workbook_uploads(self.t.uploads, self.names)

    @cached_property
    def readable(self) -> DataFrame:
        return self.workbooks.filter("readable")

    @cached_property
    def sheet_rows(self) -> DataFrame:
        """Rows of data sheets of readable workbooks."""
        rows = self.t.sheet_rows.filter(is_data_sheet(F.col("sheet_name")))
        return rows.join(self.readable.select("upload_id"), "upload_id", "left_semi")

    @cached_property
    def rules(self) -> DataFrame:
        return refresh_field_rules(self.t.field_rules)

    @cached_property
    def codes(self) -> DataFrame:
        return error_codes(self.rules)

    # --------------------------------------------------------- required fields
    @cached_property
    def required_fields(self) -> DataFrame:
        """(dataset, ordinal, field, source) for every dataset code seen in data sheets."""
        seen = (self.t.sheet_rows.select("sheet_name").filter(is_data_sheet(F.col("sheet_name")))
                .distinct().select(dataset_code(F.col("sheet_name")).alias("dataset")).distinct())
        ruled = (self.rules.filter(F.col("datafield_name").isNotNull())
                 .select(F.col("dataset_code_id").alias("dataset"), F.col("datafield_name").alias("field"))
                 .distinct())
        if not self.strict:
            ruled = ruled.limit(0)
        per = ruled.groupBy("dataset").agg(F.sort_array(F.collect_list("field")).alias("fields"))
        env = F.array(*[F.lit(f) for f in ENVELOPE_FIELDS])
        lists = (seen.join(per, "dataset", "left")
                 .select("dataset",
                         F.coalesce("fields", env).alias("fields"),
                         F.when(F.col("fields").isNull(), F.lit("envelope")).otherwise(F.lit("rule"))
                         .alias("source")))
        return lists.select("dataset", F.posexplode("fields").alias("pos", "field"), "source").select(
            "dataset", (F.col("pos") + 1).cast("int").alias("ordinal"), "field", "source")

    @cached_property
    def required_lists(self) -> DataFrame:
        """Per dataset: required fields in order, with their error codes (``None`` if uncoded)."""
        codes = bounded_broadcast(self.codes.withColumnRenamed("datafield_name", "field"))
        coded = (self.required_fields.join(codes, "field", "left")
                 .withColumn("code_text", F.coalesce(F.col("code").cast("string"), F.lit("None"))))
        return (coded.groupBy("dataset")
                .agg(F.sort_array(F.collect_list(F.struct("ordinal", "field", "code_text"))).alias("r"))
                .select("dataset", F.col("r.field").alias("req_fields"), F.col("r.code_text").alias("req_codes")))

    # ----------------------------------------------------------- sheet profile
    @cached_property
    def headers(self) -> DataFrame:
        """Header row of every data sheet, with normalised and de-duplicated names.

        Every data sheet with any row is listed; a sheet without a header row
        gets no names, so all its required columns count as missing.
        """
        sheets = self.sheet_rows.select("upload_id", "sheet_name").distinct()
        head = self.sheet_rows.filter(F.col("row_no") == 0).select("upload_id", "sheet_name", "cells")
        h = sheets.join(head, ["upload_id", "sheet_name"], "left").withColumn(
            "cells", F.coalesce(F.col("cells"), F.array().cast("array<string>")))
        raw = F.col("cells")
        names = F.transform(raw, lambda x: norm_name(x))
        final = F.transform(free_names(raw), lambda x: norm_name(x))
        filled = F.filter(final, lambda x: x.isNotNull())
        return h.select(
            "upload_id", "sheet_name",
            dataset_code(F.col("sheet_name")).alias("dataset"),
            raw.alias("raw"),
            names.alias("names"),
            final.alias("final_names"),
            # Names that are still equal once trimmed and lower-cased.
            (F.size(F.array_distinct(filled)) < F.size(filled)).alias("variant_collision"))

    @cached_property
    def profile(self) -> DataFrame:
        """One row per data sheet: headers plus required-field positions and the entity column."""
        req = self.required_lists
        p = self.headers.join(bounded_broadcast(req), "dataset", "left")
        fields = F.coalesce(F.col("req_fields"), F.array().cast("array<string>"))
        return self._keep(p.select(
            "*",
            F.transform(fields, lambda f: F.array_position(F.col("names"), f).cast("int")).alias("req_pos"),
            F.filter(fields, lambda f: ~F.array_contains(F.col("names"), f)).alias("missing_columns"),
            F.array_position(F.col("names"), F.lit("entity_id")).cast("int").alias("entity_pos")))

    # -------------------------------------------------------------- data rows
    @cached_property
    def data_rows(self) -> DataFrame:
        """Every data row (row_no >= 1) with its sheet's profile and row-level facts."""
        rows = self.sheet_rows.filter(F.col("row_no") >= 1)
        prof = self.profile.select("upload_id", "sheet_name", "dataset", "final_names", "req_pos",
                                   "req_fields", "req_codes", "entity_pos")
        j = rows.join(prof, ["upload_id", "sheet_name"])
        cells = F.col("cells")
        missing = F.transform(F.col("req_pos"), lambda p: (p == 0) | F.get(cells, p - 1).isNull())
        return j.select(
            "upload_id", "sheet_name", "dataset", "row_no", "cells", "final_names",
            "req_fields", "req_codes",
            (~F.exists(cells, lambda c: c.isNotNull())).alias("blank"),
            missing.alias("req_missing"),
            F.size(F.filter(missing, lambda b: b)).cast("int").alias("null_values"),
            F.when(F.col("entity_pos") > 0, F.get(cells, F.col("entity_pos") - 1)).alias("entity"))

    @cached_property
    def filled_rows(self) -> DataFrame:
        return self.data_rows.filter(~F.col("blank"))

    # ----------------------------------------------------------------- sheets
    @cached_property
    def blank_counts(self) -> DataFrame:
        agg = (self.data_rows.groupBy("upload_id", "sheet_name")
               .agg(F.count(F.lit(1)).alias("rows_in"), F.count_if("blank").alias("blank_rows")))
        out = self.profile.select("upload_id", "sheet_name").join(agg, ["upload_id", "sheet_name"], "left")
        return out.select("upload_id", "sheet_name",
                          F.coalesce("rows_in", F.lit(0)).cast("long").alias("rows_in"),
                          F.coalesce("blank_rows", F.lit(0)).cast("long").alias("blank_rows"),
                          (F.coalesce("rows_in", F.lit(0)) - F.coalesce("blank_rows", F.lit(0)))
                          .cast("long").alias("rows_kept"))

    @cached_property
    def sheet_facts(self) -> DataFrame:
        """Per data sheet: null required cells and entity id counts over non-blank rows."""
        agg = (self.filled_rows.groupBy("upload_id", "sheet_name")
               .agg(F.sum("null_values").alias("null_cells"),
                    F.count(F.lit(1)).alias("filled"),
                    F.countDistinct("entity").alias("distinct_ids"),
                    F.count_if(F.col("entity").isNull()).alias("null_ids")))
        p = self.profile.select("upload_id", "sheet_name", "dataset", "missing_columns", "variant_collision")
        j = p.join(agg, ["upload_id", "sheet_name"], "left")
        return self._keep(j.select("upload_id", "sheet_name", "dataset", "missing_columns", "variant_collision",
                        F.coalesce("null_cells", F.lit(0)).cast("long").alias("null_cells"),
                        F.coalesce("filled", F.lit(0)).cast("long").alias("filled"),
                        F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
                        F.coalesce("null_ids", F.lit(0)).cast("long").alias("null_ids")))

    @cached_property
    def check_mandatory(self) -> DataFrame:
        f = self.sheet_facts
        return f.select("upload_id", "sheet_name", "missing_columns", "null_cells",
                        ((F.size("missing_columns") == 0) & (F.col("null_cells") == 0)).alias("passed"))

    @cached_property
    def check_single_entity(self) -> DataFrame:
        f = self.sheet_facts
        return f.select("upload_id", "sheet_name", "distinct_ids", "null_ids",
                        ((F.col("filled") >= 1) & (F.col("distinct_ids") == 1) & (F.col("null_ids") == 0))
                        .alias("passed"))

    @cached_property
    def modal_ids(self) -> DataFrame:
        """Per sheet: the most frequent non-null entity id; ties go to the smallest."""
        counts = (self.filled_rows.filter(F.col("entity").isNotNull())
                  .groupBy("upload_id", "sheet_name", "entity").agg(F.count(F.lit(1)).alias("n")))
        return self._keep(counts.groupBy("upload_id", "sheet_name")
                          .agg(F.min_by("entity", F.struct(-F.col("n"), F.col("entity"))).alias("modal_id")))

    @cached_property
    def registered_ids(self) -> DataFrame:
        ids = (self.t.schemes.select(F.col("scheme_id").alias("id"))
               .unionByName(self.t.providers.select(F.col("provider_id").alias("id")))
               .filter(F.col("id").isNotNull()).distinct())
        return bounded_broadcast(ids)

    @cached_property
    def entity_roles(self) -> DataFrame:
        """Registered ids with their role: scheme first, then trustee, custodian, fund manager."""
        prio = F.create_map(*[x for k, v in ROLE_PRIORITY.items() for x in (F.lit(k), F.lit(v))])
        schemes = self.t.schemes.select(F.col("scheme_id").alias("entity_id"), F.lit("scheme").alias("role"),
                                        F.lit(0).alias("prio"))
        provs = self.t.providers.select(F.col("provider_id").alias("entity_id"), "role",
                                        F.try_element_at(prio, F.col("role")).alias("prio"))
        roles = schemes.unionByName(provs).filter(F.col("prio").isNotNull() & F.col("entity_id").isNotNull())
        best = roles.groupBy("entity_id").agg(F.min_by("role", "prio").alias("role"))
        return bounded_broadcast(best)

    @cached_property
    def active_providers(self) -> DataFrame:
        """(provider_id, role) with at least one active appointment."""
        p = self.t.providers.select(F.col("id").alias("provider_ref"), "provider_id", "role")
        a = self.t.appointments.filter(F.col("is_active")).select("provider_ref").distinct()
        return bounded_broadcast(p.join(a, "provider_ref", "left_semi").select("provider_id", "role").distinct())

    @cached_property
    def resolve_entity(self) -> DataFrame:
        single = self.check_single_entity.filter("passed").select("upload_id", "sheet_name")
        j = single.join(self.modal_ids, ["upload_id", "sheet_name"])
        roles = self.entity_roles.withColumnRenamed("entity_id", "modal_id")
        return (j.join(roles, "modal_id", "left")
                .select("upload_id", "sheet_name", F.col("modal_id").alias("entity_id"), "role"))

    @cached_property
    def check_active(self) -> DataFrame:
        r = self.resolve_entity
        act = self.active_providers.select(F.col("provider_id").alias("entity_id"), "role",
                                           F.lit(True).alias("active"))
        ok = (r.join(act, ["entity_id", "role"], "left")
              .select("upload_id", "sheet_name",
                      ((F.col("role") == "scheme") | F.coalesce(F.col("active"), F.lit(False))).alias("ok")))
        sheets = self.profile.select("upload_id", "sheet_name")
        return (sheets.join(ok, ["upload_id", "sheet_name"], "left")
                .select("upload_id", "sheet_name", F.coalesce("ok", F.lit(False)).alias("passed")))

    @cached_property
    def annotate_entity(self) -> DataFrame:
        modal = self.modal_ids.join(self.registered_ids.withColumnRenamed("id", "modal_id")
                                    .withColumn("registered", F.lit(True)), "modal_id", "left")
        j = self.filled_rows.select("upload_id", "sheet_name", "row_no", "entity").join(
            modal, ["upload_id", "sheet_name"], "left")
        label = (F.when(F.col("modal_id").isNull(), F.lit("MISSING:E"))
                 .when((F.col("entity") == F.col("modal_id")) & F.coalesce("registered", F.lit(False)),
                       F.lit("COMMON:NE"))
                 .otherwise(F.lit("UNCOMMON:E")))
        return j.select("upload_id", "sheet_name", "row_no", label.alias("label"))

    @cached_property
    def annotate_missing(self) -> DataFrame:
        failing = self.check_mandatory.filter(~F.col("passed")).select("upload_id", "sheet_name")
        rows = self.filled_rows.join(failing, ["upload_id", "sheet_name"], "left_semi")
        idx = F.filter(F.sequence(F.lit(1), F.greatest(F.size("req_fields"), F.lit(1))),
                       lambda i: F.coalesce(F.element_at("req_missing", i), F.lit(False)))
        idx = F.when(F.size("req_fields") > 0, idx).otherwise(F.array().cast("array<int>"))
        names = F.transform(idx, lambda i: F.element_at("req_fields", i))
        codes = F.transform(idx, lambda i: F.element_at("req_codes", i))
        n = F.size(idx).cast("string")
        code = F.when(F.size(idx) == 0, F.lit("NO_ERROR::0")).otherwise(
            F.concat(F.array_join(codes, "-"), F.lit("::"), n))
        desc = F.when(F.size(idx) == 0, F.lit("MISSING_COLUMNS:NO_ERROR::NULL_VALUES:0")).otherwise(
            F.concat(F.lit("MISSING_COLUMNS:"), F.array_join(names, "-"), F.lit("::NULL_VALUES:"), n))
        return rows.select("upload_id", "sheet_name", "row_no", code.alias("error_code"),
                           desc.alias("error_description"))

    @cached_property
    def count_row_nulls(self) -> DataFrame:
        return self.filled_rows.select("upload_id", "sheet_name", "row_no", "null_values")

    @cached_property
    def extract_rows(self) -> DataFrame:
        """Every data row of every data sheet with the sheet's normalised headers.

        Blank rows are kept; a sheet without data rows gives one marker row
        (row_no 0, cells null) so it stays visible.
        """
        heads = self.headers.select("upload_id", "sheet_name", "dataset", F.col("names").alias("headers"))
        rows = (self.sheet_rows.filter(F.col("row_no") >= 1).select("upload_id", "sheet_name", "row_no", "cells")
                .join(heads, ["upload_id", "sheet_name"]))
        empty = (heads.join(self.sheet_rows.filter(F.col("row_no") >= 1).select("upload_id", "sheet_name"),
                            ["upload_id", "sheet_name"], "left_anti")
                 .select("upload_id", "sheet_name", F.lit(0).alias("row_no"),
                         F.lit(None).cast("array<string>").alias("cells"), "dataset", "headers"))
        return rows.unionByName(empty).select("upload_id", "dataset", F.col("row_no").cast("int"), "headers",
                                              "cells")

    @cached_property
    def normalize_headers(self) -> DataFrame:
        """One row per header cell: position, raw text, normalised name, 63-character name, collision."""
        h = self.headers.select("upload_id", "sheet_name", "names",
                                F.posexplode("raw").alias("pos", "raw"))
        name = norm_name(F.col("raw"))
        collides = F.size(F.filter("names", lambda y: y == name)) > 1
        return h.select("upload_id", "sheet_name", (F.col("pos") + 1).cast("int").alias("position"), "raw",
                        name.alias("name"), F.substring(name, 1, 63).alias("name63"),
                        F.coalesce(collides, F.lit(False)).alias("collides"))

    # ------------------------------------------------------------ file grain
    @cached_property
    def fingerprints(self) -> DataFrame:
        """Content identity of each readable workbook.

        The content is the sequence of its data sheets in name order, each as
        its header row and its non-blank rows in row order. Each element is
        hashed with its place (sheet ordinal, row position) and the hashes are
        combined with XOR per 60-bit word, a partial aggregation; equal
        sequences give equal fingerprints, a reordering changes them, and file
        or sheet names play no part. The row position needs the rank among
        non-blank rows of a sheet: a window over the hashes of one sheet, which a
        workbook bounds at 1,048,576 rows.
        """
        ordn = (self.headers.select("upload_id", "sheet_name")
                .withColumn("sheet_ord", F.dense_rank().over(Window.partitionBy("upload_id").orderBy("sheet_name"))))
        rows = (self.sheet_rows.filter((F.col("row_no") == 0) | F.exists("cells", lambda c: c.isNotNull()))
                .select("upload_id", "sheet_name", "row_no", F.sha2(_cells_text(F.col("cells")), 256).alias("content")))
        place = F.row_number().over(Window.partitionBy("upload_id", "sheet_name").orderBy("row_no"))
        # a header row, if there is one, has place 0; data rows count from 1
        first = F.min("row_no").over(Window.partitionBy("upload_id", "sheet_name")) == 0
        el = rows.withColumn("pos", place - first.cast("int")).join(ordn, ["upload_id", "sheet_name"])
        words = _sha_words(F.concat_ws("|", F.col("sheet_ord").cast("string"), F.col("pos").cast("string"), "content"))
        agg = (el.select("upload_id", *[w.alias(f"w{i}") for i, w in enumerate(words)])
               .groupBy("upload_id")
               .agg(F.count(F.lit(1)).alias("n"), *[F.bit_xor(f"w{i}").alias(f"x{i}") for i in range(4)]))
        files = self.readable.select("upload_id")
        j = files.join(agg, "upload_id", "left")
        parts = [F.coalesce(F.col("n"), F.lit(0)).cast("string")] + [
            F.coalesce(F.col(f"x{i}"), F.lit(0)).cast("string") for i in range(4)]
        return self._keep(j.select("upload_id", F.sha2(F.concat_ws(",", *parts), 256).alias("fingerprint")))

    @cached_property
    def dedupe_run(self) -> DataFrame:
        """First upload of each content among readable, non-returned workbooks."""
        return self.first_of_content(["received_at", "file_path", "upload_id"])

    def first_of_content(self, order: list[str], uploads: DataFrame | None = None) -> DataFrame:
        cand = (uploads if uploads is not None else self.readable).filter(~F.col("returned"))
        c = cand.select("upload_id", *[o for o in order if o != "upload_id"]).join(self.fingerprints, "upload_id")
        firsts = c.groupBy("fingerprint").agg(
            F.min_by("upload_id", F.struct(*[F.col(o) for o in order])).alias("first_upload_id"))
        return (c.join(firsts, "fingerprint")
                .select("upload_id", "first_upload_id",
                        (F.col("first_upload_id") != F.col("upload_id")).alias("duplicate")))

    @cached_property
    def file_checks(self) -> DataFrame:
        """Per readable workbook: any data sheet failing the mandatory or the entity check."""
        m = self.check_mandatory.groupBy("upload_id").agg(F.bool_or(~F.col("passed")).alias("mandatory_fail"))
        e = self.check_active.groupBy("upload_id").agg(F.bool_or(~F.col("passed")).alias("entity_fail"))
        return (self.readable.select("upload_id").join(m, "upload_id", "left").join(e, "upload_id", "left")
                .select("upload_id", F.coalesce("mandatory_fail", F.lit(False)).alias("mandatory_fail"),
                        F.coalesce("entity_fail", F.lit(False)).alias("entity_fail")))

    @cached_property
    def verdicts(self) -> DataFrame:
        """One verdict per workbook upload, first that applies:
        INVALID_RESUBMISSION, CORRUPT, RESUBMISSION, INVALID, VALID."""
        resub = self.first_of_content(["received_at", "upload_id"]).select(
            "upload_id", F.col("duplicate").alias("resubmitted"))
        j = (self.workbooks.join(resub, "upload_id", "left").join(self.file_checks, "upload_id", "left"))
        status = (F.when(F.col("returned"), F.lit("INVALID_RESUBMISSION"))
                  .when(~F.col("readable"), F.lit("CORRUPT"))
                  .when(F.coalesce("resubmitted", F.lit(False)), F.lit("RESUBMISSION"))
                  .when(F.col("mandatory_fail") | F.col("entity_fail"), F.lit("INVALID"))
                  .otherwise(F.lit("VALID")))
        reason = (F.when(F.col("status") == "CORRUPT", F.lit(ROUTE_SUFFIX["CORRUPT"]))
                  .when(F.col("status") == "RESUBMISSION", F.lit(ROUTE_SUFFIX["RESUBMISSION"]))
                  .when((F.col("status") == "INVALID") & F.col("mandatory_fail"), F.lit(ROUTE_SUFFIX["mandatory"]))
                  .when(F.col("status") == "INVALID", F.lit(ROUTE_SUFFIX["entity"])))
        fn = F.col("file_name")
        routed = F.when(reason.isNull(), fn).otherwise(F.concat(base_name(fn), reason, extension(fn)))
        v = j.withColumn("status", status)
        return self._keep(v.select("upload_id", "file_name", "file_path", "received_at", "status",
                        code_of(F.col("status")).alias("error_code"), routed.alias("routed_name"),
                        F.coalesce("mandatory_fail", F.lit(False)).alias("mandatory_fail"),
                        F.coalesce("entity_fail", F.lit(False)).alias("entity_fail")))

    @cached_property
    def stage_verdicts(self) -> DataFrame:
        """Staging-side verdict of VALID workbooks: VALID, RESUBMISSION or DUPLICATE_COLUMN."""
        valid = self.verdicts.filter(F.col("status") == "VALID").select("upload_id", "file_name")
        coll = self.headers.groupBy("upload_id").agg(F.bool_or("variant_collision").alias("collision"))
        j = valid.join(self.dedupe_run.select("upload_id", "duplicate"), "upload_id", "left").join(
            coll, "upload_id", "left")
        status = (F.when(F.coalesce("duplicate", F.lit(False)), F.lit("RESUBMISSION"))
                  .when(F.coalesce("collision", F.lit(False)), F.lit("DUPLICATE_COLUMN"))
                  .otherwise(F.lit("VALID")))
        return self._keep(j.select("upload_id", "file_name", status.alias("status"), F.coalesce(
            "collision", F.lit(False)).alias("collision")).withColumn("code", code_of(F.col("status"))))

    @cached_property
    def manifest(self) -> DataFrame:
        """Per readable workbook: name, times, data sheet names and their first five headers."""
        ff = F.concat_ws(",", F.slice("raw", 1, 5))
        sheets = (self.headers.groupBy("upload_id")
                  .agg(F.sort_array(F.collect_list(F.struct("sheet_name", ff.alias("ff")))).alias("s")))
        j = self.readable.join(sheets, "upload_id", "left")
        empty = F.array().cast("array<string>")
        return j.select("upload_id", "file_name", "created_at", "modified_at",
                        F.coalesce(F.col("s.sheet_name"), empty).alias("sheet_names"),
                        F.coalesce(F.col("s.ff"), empty).alias("first_five_columns"))

    # ---------------------------------------------------------------- staging
    @cached_property
    def staged_uploads(self) -> DataFrame:
        """Uploads that stage: VALID on validation, with columns that can be told apart.

        Of equal files received at one time, validation accepts the one with the
        smallest id; it is staged, whatever the order of their paths.
        """
        return self.stage_verdicts.filter(~F.col("collision")).select("upload_id")

    @cached_property
    def staged_maps(self) -> DataFrame:
        """Staged data rows as maps from column name to cell text (null cells left out).

        Columns: batch_id, dataset, row_no, loaded_at, values, ncols (columns the sheet submitted).
        """
        rows = self.filled_rows.join(self.staged_uploads, "upload_id", "left_semi")
        loaded = self.t.uploads.select("upload_id", F.col("received_at").alias("loaded_at"))
        pairs = F.filter(F.arrays_zip(F.col("final_names").alias("k"), F.col("cells").alias("v")),
                         lambda z: z["k"].isNotNull() & z["v"].isNotNull())
        return (rows.join(loaded, "upload_id")
                .select(F.col("upload_id").alias("batch_id"), "dataset", F.col("row_no").cast("long"),
                        "loaded_at", F.map_from_entries(pairs).alias("values"),
                        F.size(F.filter("final_names", lambda k: k.isNotNull())).alias("ncols")))

    @cached_property
    def staged_cells(self) -> DataFrame:
        """One row per non-empty cell of every staged data row."""
        m = self.staged_maps
        return m.select("batch_id", "dataset", "row_no", F.explode("values").alias("column", "value"),
                        "loaded_at").select("batch_id", "dataset", "row_no", "column", "value", "loaded_at")

    def drop_resubmissions(self, cutoff) -> DataFrame:
        """Split the workbooks received at or after ``cutoff`` against the ledger of earlier runs.

        The ledger holds the content of earlier uploads that were first of
        their content and pass every check when judged alone. A run upload is a resubmission when its
        content is in the ledger or repeats an earlier upload of the same run.
        """
        ts = F.lit(cutoff).cast("timestamp")
        before = self.t.with_frames(uploads=self.t.uploads.filter(F.col("received_at") < ts))
        earlier = Submissions(before, self.strict, self.materialize, self.names)
        ledger = (earlier.file_checks.filter(~F.col("mandatory_fail") & ~F.col("entity_fail")).select("upload_id")
                  .join(earlier.dedupe_run.filter(~F.col("duplicate")).select("upload_id"), "upload_id")
                  .join(self.fingerprints, "upload_id").select("fingerprint").distinct()
                  .withColumn("in_ledger", F.lit(True)))
        run = self.readable.filter(~F.col("returned") & (F.col("received_at") >= ts))
        dup = self.first_of_content(["received_at", "file_path", "upload_id"], run)
        j = (run.select("upload_id").join(self.fingerprints, "upload_id")
             .join(ledger, "fingerprint", "left").join(dup.select("upload_id", "duplicate"), "upload_id", "left"))
        return j.select("upload_id", (F.coalesce("in_ledger", F.lit(False)) |
                                      F.coalesce("duplicate", F.lit(False))).alias("resubmission"))


# Reference SQL (DuckDB) of the rule cleaning, used to test the Spark plans.
REFRESH_FIELD_RULES_SQL = r"""
SELECT regexp_replace(dataset_code_id, '^\s+|\s+$', '', 'g') AS dataset_code_id,
       lower(regexp_replace(datafield_name, '^\s+|\s+$', '', 'g')) AS datafield_name,
       lower(regexp_replace(validation_rule, '^\s+|\s+$', '', 'g')) AS validation_rule
FROM field_rules
WHERE lower(regexp_replace(validation_rule, '^\s+|\s+$', '', 'g')) = 'mandatory field'
"""

ERROR_CODES_SQL = r"""
WITH names AS (
  SELECT DISTINCT lower(regexp_replace(datafield_name, '^\s+|\s+$', '', 'g')) AS datafield_name
  FROM field_rules
  WHERE lower(regexp_replace(validation_rule, '^\s+|\s+$', '', 'g')) = 'mandatory field'
    AND datafield_name IS NOT NULL)
SELECT datafield_name, CAST(dense_rank() OVER (ORDER BY datafield_name COLLATE "binary") - 1 AS INTEGER) AS code
FROM names
"""
