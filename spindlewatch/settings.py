"""Settings for segmenting signals into windows."""

from dataclasses import dataclass


@dataclass(frozen=True)
class WindowSpec:
    """Sliding window settings: window ``i`` contains ``size`` samples starting at ``i * stride``.

    Recordings have no sampling rate metadata, so the rate is configured per run.
    """

    size: int = 2048
    stride: int = 512
    rate_hz: int = 12000

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value <= 0:
                raise ValueError(f"{name} must be positive, got {value}")

    @property
    def bin_width_hz(self) -> float:
        """Spacing between adjacent frequency bins in a window's spectrum."""
        return self.rate_hz / self.size


DEFAULT_SPEC = WindowSpec()
