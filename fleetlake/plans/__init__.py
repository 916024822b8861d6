"""Job entry points that read the shop tables from a folder and run one job."""
