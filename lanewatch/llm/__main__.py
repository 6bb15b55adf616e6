from lanewatch.cli import main

main(packages=["lanewatch.llm"])
