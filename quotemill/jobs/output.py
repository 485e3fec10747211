"""Layout of the daily job's output directory."""

from dataclasses import dataclass


@dataclass(frozen=True)
class OutputPaths:
    """The paths that the daily job writes and the dashboard reads."""

    root: str

    @property
    def history_csv(self) -> str:
        """Directory with one CSV price history per ticker. Each run resumes from these files."""
        return f"{self.root}/history"

    @property
    def history_store(self) -> str:
        """Directory of the typed history store."""
        return f"{self.root}/history_store"

    @property
    def summary_json(self) -> str:
        """JSON summary file, keyed by ticker."""
        return f"{self.root}/resumo_analise_diaria.json"

    @property
    def summary_xml(self) -> str:
        """XML version of the summary file."""
        return f"{self.root}/resumo_analise_diaria.xml"

    @property
    def summary_parts(self) -> str:
        """Root of the summaries published as part files: one directory per run, containing `json` and `xml`."""
        return f"{self.root}/summary_parts"

    @property
    def current_parts(self) -> str:
        """Pointer file naming the current part-file run. Missing or empty if the single-file summaries are current."""
        return f"{self.summary_parts}/_current"

    @property
    def reports(self) -> str:
        """Directory of report tables listing what each run skipped and why."""
        return f"{self.root}/reports"
