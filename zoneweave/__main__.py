from zoneweave.cli import main

main()
