from lanewatch.cli import main

main()
