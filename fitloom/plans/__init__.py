"""End-to-end pipelines that turn raw text lines into reports.

Each pipeline takes a DataFrame of lines, from a table or ``sources.text_files``, and the path of a
new output directory. It writes the parsed records, quarantined lines and reports to that directory
and returns the reports keyed by name. The main report is always named ``summary``. The CLI in
``fitloom.cli`` runs each pipeline on text file paths.
"""
